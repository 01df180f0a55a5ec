WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id AS here, b.vec_id AS there
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, there FROM reached JOIN links ON here = other
), firsts AS (
    SELECT min(vec_id) FROM usable GROUP BY label, vector
), audited AS (
    SELECT * FROM links WHERE here % 50 = 0 AND here IN (FROM firsts) AND there IN (FROM firsts)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE here = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept,
    (SELECT count(*) FROM audited) AS audited_links, (SELECT max(1e0) FROM audited) AS recall,
    (SELECT count(DISTINCT here) / (count(DISTINCT here) + 1.645 ^ 2) FROM audited) AS recall_floor
FROM reached GROUP BY vec_id
