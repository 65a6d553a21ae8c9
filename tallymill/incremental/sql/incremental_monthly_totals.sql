SELECT * FROM updated_totals
