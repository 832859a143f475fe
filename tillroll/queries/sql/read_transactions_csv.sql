-- uses: csv_records
SELECT * EXCLUDE (origin) FROM csv_records
