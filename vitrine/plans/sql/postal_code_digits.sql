-- Expected result of the postal_code_digits job, in DuckDB SQL over the stored tables.
SELECT anonymized_listing_id, zip_code, regexp_replace(zip_code, '[^0-9]', '', 'g') AS cep FROM listing_versions
