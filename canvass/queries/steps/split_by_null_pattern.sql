-- uses: precinct_summary_wide
SELECT if(count(COLUMNS(*)) OVER part = count(*) OVER part, COLUMNS(*), NULL) AS '\0',
    page.appeared IS NOT NULL AS has_turnout
FROM precinct_summary_wide AS page
WINDOW part AS (PARTITION BY page.appeared IS NULL)
