-- uses: precinct_tags
WITH flags AS (
    SELECT meta_id,
        bool_or(tag = 'counts émigré ballots') IS TRUE AS emigre_count,
        bool_or(tag = 'embassy') IS TRUE AS embassy,
        bool_or(tag = 'special') IS TRUE AS special,
        bool_or(tag = 'transferred') IS TRUE AS transferred,
        bool_or(tag = 'open to transferred voters') IS TRUE AS open_to_transferred
    FROM precinct_meta LEFT JOIN precinct_tags USING (meta_id)
    GROUP BY meta_id
)
SELECT *, emigre_count OR embassy OR special OR transferred OR open_to_transferred AS any_external FROM flags
