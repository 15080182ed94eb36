"""DuckDB equivalents of the corpus queries expressible in SQL, written for clarity over scale."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

SIMILAR_VECTORS = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id <> b.vec_id
          AND CASE WHEN len(a.vector) = len(b.vector)
                   THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98),
    reached AS (
        SELECT vec_id, vec_id AS node FROM embeddings
        UNION SELECT r.vec_id, other FROM reached r JOIN links l ON l.vec_id = r.node)
    SELECT vec_id, (SELECT count(*) FROM links WHERE vec_id = r.vec_id) AS n_links,
           min(node) AS component_id, vec_id = min(node) AS kept
    FROM reached r GROUP BY vec_id"""
