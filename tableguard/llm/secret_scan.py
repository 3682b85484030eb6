"""Detect known credential formats by pattern matching, and keys of unknown format by randomness testing.

Each long token gets a p-value from the tests in :mod:`randomness`. The Benjamini-Hochberg procedure, applied across
the corpus, discards tokens that are significantly non-random, and the rest are reported. It runs separately for each
length class because statistical power grows with length: a long token needs a much smaller p-value than a short one
to be discarded.

A key concatenated with a prefix or path does not look random as a whole. Discarded tokens are therefore split on
``-``, ``_`` and ``/``, and their long pieces go through the same procedure, each with its own inferred encoding. Pieces
are tested as a separate family and do not affect which whole tokens are reported.

Uses only Spark SQL expressions. The text is read once and never shuffled; only p-value histograms are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    nvl,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tableguard.functions.arrays import let, prefix_scan
from tableguard.llm.columns import select_id_and_text
from tableguard.llm.randomness import run_battery
from tableguard.plans.once import with_column_once
from tableguard.plans.scratch import materialize

KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
# P-values are rounded up to a log2 grid with this many steps per bit, which bounds the histogram size.
_STEPS_PER_BIT, _MOST_BITS = 8, 64


def find_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of ``kind``, ``start``, ``end``, ``encoding`` and ``p_value`` structs.

    Offsets are zero-based, end-exclusive code point positions. Spans are sorted by start, then in ``KINDS`` order:

    - ``assign``: a password, secret, token or API key assigned a value of six or more characters;
    - ``access``: an access key id, ``AKIA`` followed by at least 16 uppercase letters or digits;
    - ``hex``: 24 or more lowercase hexadecimal digits;
    - ``random``: any other token of at least ``min_token_length`` base64 characters that passes the randomness tests.
      Tokens that fail are split on ``-``, ``_`` and ``/``, and each piece that is long enough and passes is reported.
      Only this kind has an ``encoding`` and a ``p_value``.

    ``false_discovery_rate`` bounds the expected fraction of truly random tokens among those discarded in the shortest
    length class. The rate halves each time the token length doubles.

    Null or empty text yields no spans. Texts and tokens are never truncated. Duplicate rows and null ids are
    preserved, and tokens with equal p-values and lengths are classified identically. Other columns are ignored. Empty
    input returns an empty result.
    """
    matches = _detect_by_pattern(col("text"))
    tokens = _score_token_randomness(col("text"), min_token_length)
    scanned = materialize(
        select_id_and_text(docs).select(
            "doc_id", matches.alias("shaped"), tokens.alias("tokens")
        )
    )
    cutoffs = _compute_cutoffs(scanned.select(inline("tokens")), false_discovery_rate)
    pieces = flatten(
        F.filter("tokens", lambda token: ~_is_below_cutoff(token, cutoffs)).pieces
    )
    piece_cutoffs = _compute_cutoffs(
        scanned.select(inline(pieces)), false_discovery_rate
    )
    spans = concat(
        "shaped",
        F.filter("tokens", lambda token: _is_below_cutoff(token, cutoffs)).span,
        F.filter(pieces, lambda piece: _is_below_cutoff(piece, piece_cutoffs)).span,
    )
    return with_column_once(
        scanned, "secrets", let(sort_array(spans), _finalize_spans)
    ).select("doc_id", "secrets")


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``. Offsets are prefix sums of the gap and match lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )

        def build_match(value: Column, end: Column) -> Column:
            return struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            )

        return when(size(matches) > 0, zip_with(matches, ends, build_match)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _build_span(kind: str, match: Column, results: Column | None = None) -> Column:
    """Build a span struct whose field order makes it sort by start, kind and end."""
    results = (
        lit(None).cast("STRUCT<encoding: STRING, p_value: DOUBLE>")
        if results is None
        else results
    )
    return struct(
        match.start.alias("start"),
        lit(KINDS.index(kind)).alias("kind"),
        match.end.alias("end"),
        results.encoding.alias("encoding"),
        results.p_value.alias("p_value"),
    )


def _detect_by_pattern(text: Column) -> Column:
    def has_value(match: Column) -> Column:
        return length(regexp_extract(match.value, _ASSIGNMENT, 2)) >= _MIN_VALUE_LENGTH

    return concat(
        transform(
            F.filter(_find_matches(text, _ASSIGNMENT), has_value),
            lambda match: _build_span("assign", match),
        ),
        transform(
            _find_matches(text, _ACCESS_KEY), lambda match: _build_span("access", match)
        ),
        transform(_find_matches(text, _HEX), lambda match: _build_span("hex", match)),
    )


def _score_token_randomness(text: Column, min_length: int) -> Column:
    """Return each long token's ``span``, zero-based ``length_class`` and ``surprise`` (quantized -log2 of its p-value).

    Each token also has a ``pieces`` array whose elements have the same three fields.
    """

    def build_score(match: Column, results: Column) -> Column:
        return struct(
            _build_span("random", match, results).alias("span"),
            (length(F.bin(floor(length(match.value) / min_length))) - 1).alias(
                "length_class"
            ),
            floor(
                least(-log2(results.p_value), lit(_MOST_BITS)) * _STEPS_PER_BIT
            ).alias("surprise"),
        )

    def score_match(match: Column) -> Column:
        return let(
            run_battery(match.value), lambda results: build_score(match, results)
        )

    def score_token_and_pieces(token: Column) -> Column:
        scored = transform(
            concat(array(token), _split_token(token, min_length)), score_match
        )
        return let(
            scored,
            lambda scores: scores[0].withField(
                "pieces", F.slice(scores, 2, size(scores))
            ),
        )

    return transform(
        _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), score_token_and_pieces
    )


def _split_token(token: Column, min_length: int) -> Column:
    """Split a token on ``-``, ``_`` and ``/``, returning pieces of at least ``min_length`` with document offsets.

    Tokens without a separator yield an empty array.
    """

    def shift_offsets(piece: Column) -> Column:
        return struct(
            piece.value.alias("value"),
            *((token.start + piece[key]).alias(key) for key in ("start", "end")),
        )

    pieces = transform(
        _find_matches(token.value, f"[^/_-]{{{min_length},}}"), shift_offsets
    )
    return when(token.value.rlike("[/_-]"), pieces).otherwise(array())


def _is_below_cutoff(token: Column, cutoffs: Column) -> Column:
    return token.surprise < cutoffs[token.length_class]


def _compute_cutoffs(tokens: DataFrame, false_discovery_rate: float) -> Column:
    """Return an array with the minimum ``surprise`` at which a token is discarded as non-random, per length class."""
    by_class = Window.partitionBy("length_class")
    rank, n_tokens = (
        F.sum("count").over(window)
        for window in (by_class.orderBy(desc("surprise")), by_class)
    )
    critical_value = false_discovery_rate / F.pow(2, "length_class") * rank / n_tokens
    histogram = (
        tokens.groupBy("length_class", "surprise")
        .count()
        .withColumn("allowed", critical_value)
    )
    significant_bins = histogram.filter(
        F.pow(2, -col("surprise") / _STEPS_PER_BIT) <= col("allowed")
    )
    cutoffs = dict(
        significant_bins.groupBy("length_class").agg(F.min("surprise")).collect()
    )
    # A string has fewer than 2**31 characters, so there are at most 31 length classes.
    return lit(
        [
            cutoffs.get(length_class, _MOST_BITS * _STEPS_PER_BIT + 1)
            for length_class in range(31)
        ]
    )


def _finalize_spans(spans: Column) -> Column:
    """Drop random tokens contained in another span and map kind indices to names. ``spans`` must be sorted."""

    def resolve_kind_name(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "encoding", "p_value")
        )
        return struct(lit(list(KINDS))[span.kind].alias("kind"), *fields)

    def drop_contained_tokens(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span.kind != KINDS.index("random"))
            | (span.end > nvl(get(max_ends, i - 1), lit(0))),
        )

    return transform(
        let(prefix_scan(spans.end, greatest), drop_contained_tokens), resolve_kind_name
    )
