SELECT *
FROM (
    SELECT table_name, file_name, line_no,
        unnest([
            if(len(fields) < declared, 'too_few_fields', NULL),
            if(len(fields) > declared, 'too_many_fields', NULL),
            if(date_text IS NOT NULL AND date_value IS NULL, 'bad_date', NULL),
            if(money_text IS NOT NULL AND money_value IS NULL, 'bad_money', NULL)
        ]) AS problem,
        line_text
    FROM csv_fields
    JOIN (VALUES ('transactions', 5), ('accounts', 4), ('customers', 3)) layouts(table_name, declared)
        USING (table_name)
)
WHERE problem IS NOT NULL
