"""DuckDB statements of the sentiment feature queries' results, used by the
test suite as exact oracles.

The hashed-bucket rule is spelled out as MurmurHash3 x86_32 (seed 42) over
each token's bytes (tokens are ASCII letters after cleaning), computed with
64-bit unsigned arithmetic masked to 32 bits.
"""

from __future__ import annotations

from privlake.plans.reviews import duck_content_words

_M = 4294967295


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & {_M}"


def _mulmod(x: str, c: int) -> str:
    return f"((({x}) * {c}::UBIGINT) & {_M})"


def _mixk(k: str) -> str:
    return _mulmod(_rotl(_mulmod(k, 0xCC9E2D51), 15), 0x1B873593)


def _block(j: str) -> str:
    return "(" + " + ".join(f"(ascii(substr(t, 4 * ({j}) + {o + 1}, 1))::UBIGINT << {8 * o})"
                            for o in range(4)) + ")"


_BODY = (f"list_reduce(list_transform(range(length(t) // 4), lambda j: {_block('j')}), "
         f"lambda h, k: ((({_rotl('xor(h, ' + _mixk('k') + ')', 13)}) * 5 + 3864292196) & {_M}), 42::UBIGINT)")
_TAIL = "(" + " + ".join(
    f"(CASE WHEN length(t) % 4 > {o} THEN ascii(substr(t, (length(t) // 4) * 4 + {o + 1}, 1))::UBIGINT "
    f"ELSE 0 END << {8 * o})" for o in range(3)) + ")"


def duck_term_buckets(terms_sql: str, num_buckets: int = 250) -> str:
    """CTE chain mapping each distinct term ``t`` of ``terms_sql`` to its bucket ``b``."""
    return f"""
mh0 AS (SELECT t, {_BODY} AS h, {_TAIL} AS tk FROM (SELECT DISTINCT t FROM ({terms_sql}))),
mh1 AS (SELECT t, xor(CASE WHEN length(t) % 4 > 0 THEN xor(h, {_mixk('tk')}) ELSE h END,
                      length(t)::UBIGINT) AS h FROM mh0),
mh2 AS (SELECT t, {_mulmod('xor(h, h >> 16)', 0x85EBCA6B)} AS h FROM mh1),
mh3 AS (SELECT t, {_mulmod('xor(h, h >> 13)', 0xC2B2AE35)} AS h FROM mh2),
mh4 AS (SELECT t, xor(h, h >> 16) AS h FROM mh3),
term_bucket AS (SELECT t, (((CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END)
                   % {num_buckets}) + {num_buckets}) % {num_buckets} AS b FROM mh4)"""


_KEPT = f"""
kept AS (SELECT row_number() OVER () AS rid, review_id, sentiment, {duck_content_words('review')} AS toks
         FROM film_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL),
ex AS (SELECT rid, unnest(toks) AS t FROM kept),
{duck_term_buckets('SELECT t FROM ex')},
counts AS (SELECT rid, b::INT AS b, count(*)::DOUBLE AS n FROM ex JOIN term_bucket USING (t) GROUP BY ALL),
ndocs AS (SELECT count(*) AS n_docs FROM kept),
dfreq AS (SELECT b, count(*) AS doc_freq FROM counts GROUP BY b)"""

HASHED_TERM_COUNTS_SQL = f"""
WITH {_KEPT},
maps AS (SELECT rid, map_from_entries(list(struct_pack(k := b, v := n))) AS features FROM counts GROUP BY rid)
SELECT kept.review_id, coalesce(maps.features, MAP {{}}::MAP(INT, DOUBLE)) AS features
FROM kept LEFT JOIN maps USING (rid)
"""

TF_IDF_SQL = f"""
WITH {_KEPT},
w AS (SELECT c.rid, c.b, c.n * ln((nd.n_docs + 1.0) / (d.doc_freq + 1.0)) AS v
      FROM counts c JOIN dfreq d USING (b), ndocs nd),
maps AS (SELECT rid, map_from_entries(list(struct_pack(k := b, v := v))) AS features FROM w GROUP BY rid)
SELECT kept.review_id, coalesce(maps.features, MAP {{}}::MAP(INT, DOUBLE)) AS features
FROM kept LEFT JOIN maps USING (rid)
"""

IDF_WEIGHTS_SQL = f"""
WITH {_KEPT}
SELECT r.range::INT AS bucket, coalesce(d.doc_freq, 0)::BIGINT AS doc_freq,
       ln((nd.n_docs + 1.0) / (coalesce(d.doc_freq, 0) + 1.0)) AS idf
FROM range(250) r LEFT JOIN dfreq d ON d.b = r.range, ndocs nd
"""

FEATURE_SETS_SQL = f"""
WITH {_KEPT},
ranks AS (SELECT sentiment, (row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1)::DOUBLE AS label
          FROM kept GROUP BY sentiment),
maps AS (SELECT rid, map_from_entries(list(struct_pack(k := b, v := n))) AS features FROM counts GROUP BY rid)
SELECT kept.review_id, kept.sentiment, ranks.label, kept.toks AS tokens,
       coalesce(maps.features, MAP {{}}::MAP(INT, DOUBLE)) AS features
FROM kept JOIN ranks USING (sentiment) LEFT JOIN maps USING (rid)
"""

WORD2VEC_VOCABULARY_SQL = f"""
SELECT t AS word, count(*)::BIGINT AS occurrences
FROM (SELECT unnest({duck_content_words('review')}) AS t
      FROM film_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL)
GROUP BY t HAVING count(*) >= 5
"""

EMBEDDING_MINMAX_SQL = """
WITH r AS (SELECT vec_id, embedding FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
e AS (SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS i FROM r),
s AS (SELECT i, min(x) AS mn, max(x) AS mx FROM e GROUP BY i)
SELECT vec_id, list(CASE WHEN mx = mn THEN 0.5 ELSE (x - mn) / (mx - mn) END ORDER BY i) AS scaled
FROM e JOIN s USING (i) GROUP BY vec_id
"""
