"""The main jobs: convert the CSV exports, merge the three bank tables and write the six reports."""
