-- uses: merged_fact
SELECT * EXCLUDE (merge_action) FROM merged_fact
