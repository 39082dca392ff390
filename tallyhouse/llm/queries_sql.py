"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""


def _split_words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^ \t-\r]+')"


NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scores AS (
        SELECT query.vec_id AS query_id, candidate.vec_id,
               cast(list_inner_product(query.vector, candidate.vector) AS bigint) AS score
        FROM vectors AS query JOIN vectors AS candidate ON query.vec_id != candidate.vec_id
        WHERE query.vec_id % 100 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 10
"""

REPEATED_PASSAGES = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_split_words_sql("text")} AS words FROM documents)
    ),
    windows AS (
        SELECT doc_id, place, md5(string_agg(word, ' ') OVER passage) AS content
        FROM words
        WINDOW passage AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        )
        QUALIFY count(*) OVER passage = 50
    ),
    covered AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS removed
        FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
    )
    SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), ''))
               AS kept_sha256
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
"""

LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 2, 2)), lambda n: array_to_string(words[n:n + 3], ' ')
        )) AS shingle
        FROM (SELECT doc_id, {_split_words_sql(LOWER_CASE)} AS words FROM documents) WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS partner
        FROM sized AS a JOIN sized AS b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
    )
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
           doc_id = component_id AS kept
    FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY doc_id
"""

DEDUPLICATED_LINES = f"""
    WITH lines AS (
        SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS serial
        FROM (
            SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
        )
    ),
    words AS (
        SELECT serial, unnest(words) AS word, len(words) AS size
        FROM (SELECT serial, list_distinct({_split_words_sql("line")}) AS words FROM lines)
    ),
    removed AS (
        SELECT DISTINCT a.serial, true AS is_removed
        FROM words AS a JOIN words AS b ON a.word = b.word AND b.serial < a.serial
            AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        GROUP BY a.serial, b.serial, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    )
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY serial) FILTER (is_removed IS NULL),
                    if(count(line) > 0, '', NULL)) AS text,
           count(line) AS n_lines, count(is_removed) AS n_removed
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (serial)
    GROUP BY doc_id
"""
