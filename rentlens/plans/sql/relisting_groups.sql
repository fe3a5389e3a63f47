-- uses: posting_groups
SELECT * FROM posting_groups WHERE n_postings > 1
