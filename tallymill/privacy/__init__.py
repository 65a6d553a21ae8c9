"""Jobs that protect personal data: erasure and pseudonymisation."""
