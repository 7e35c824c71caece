-- uses: near_copy_links
SELECT doc_id, n_shingles, component_id FROM near_copy_links
