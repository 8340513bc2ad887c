-- uses: archive_result_pages
SELECT * EXCLUDE (n_bytes) FROM archive_result_pages
