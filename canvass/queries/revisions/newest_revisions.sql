SELECT DISTINCT ON (inst_url) inst_url, revision_id
FROM page_revisions
ORDER BY inst_url, scraped_at DESC, revision_id DESC
