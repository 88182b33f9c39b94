"""Independent DuckDB SQL reference implementation of the BM25 search, using a term table instead of the automaton."""

from string import ascii_lowercase, ascii_uppercase

_TERMS_SQL = rf"""regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
)"""

BENCHMARK_MATCHES_SQL = f"""
WITH occurrences AS (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents),
asked AS (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark),
corpus AS (SELECT count(DISTINCT doc_id) AS all_documents, count(*) AS all_terms FROM occurrences),
frequencies AS (SELECT doc_id, term, count(*) AS times FROM occurrences GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * all_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM frequencies, corpus
    GROUP BY term, all_documents
),
lengths AS (
    SELECT doc_id, 50 + (50 * count(*) * all_documents) // all_terms AS relative_length
    FROM occurrences, corpus
    GROUP BY doc_id, all_documents, all_terms
),
scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * times) // (1000 * times + 20 * relative_length))) AS score
    FROM asked JOIN weights USING (term) JOIN frequencies USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER best_first::INT AS rank, doc_id, score::BIGINT AS score
FROM scores
WHERE score > 0
WINDOW best_first AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 50
"""
