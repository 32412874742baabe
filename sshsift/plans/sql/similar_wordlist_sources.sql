-- uses: similar_pairs
SELECT source_a, source_b, shared_names, similarity FROM similar_pairs WHERE source_a < source_b
