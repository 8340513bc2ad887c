-- uses: nominating_organization
SELECT unnest(string_split(nid, '-')) AS party_pid, nid AS org_nid FROM nominating_organization
