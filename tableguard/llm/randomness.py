"""Spark SQL expressions that test whether a token was drawn uniformly at random from its encoding's alphabet."""

import math
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from tableguard.functions.arrays import index_range, let, total

# Maps each encoding to its alphabet and detection pattern. The first matching encoding is used.
# Single-case tokens without digits are far more likely to be words than base32 or base36, so they are tested as base62.
ENCODINGS = {
    "hex": (digits + "abcdef", "[0-9a-f]+"),
    "upper_hex": (digits + "ABCDEF", "[0-9A-F]+"),
    "base32": ("234567" + ascii_uppercase, "(?=.*[2-7])[2-7A-Z]+"),
    "base36": (digits + ascii_lowercase, "(?=.*[0-9])[0-9a-z]+"),
    "upper_base36": (digits + ascii_uppercase, "(?=.*[0-9])[0-9A-Z]+"),
    "base62": (digits + ascii_uppercase + ascii_lowercase, "[0-9A-Za-z]+"),
    "base64": (digits + ascii_uppercase + ascii_lowercase + "+/", "[0-9A-Za-z+/_-]+"),
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z+/]")
_MIN_P_VALUE = 1e-30


def run_battery(token: Column) -> Column:
    """Return a struct with the token's ``encoding``, each test's p-value and a combined ``p_value`` (Fisher's method).

    Random tokens have p-values spread over [0, 1]. Words, identifiers, paths, counters and padding score close to 0.

    - ``uniformity``: chi-squared test that all symbols of the alphabet are equally frequent;
    - ``balance``: chi-squared test over digits, uppercase and other symbols, which has power even with few repeats;
    - ``runs``: Wald-Wolfowitz runs test on transitions between the two halves of the alphabet;
    - ``correlation``: serial correlation test on adjacent symbols.
    """

    def compute_p_values(
        normalized: Column, alphabet: Column, symbols: Column
    ) -> Column:
        return struct(
            _uniformity_p_value(symbols, length(alphabet)).alias("uniformity"),
            _class_balance_p_value(normalized, alphabet).alias("balance"),
            _runs_p_value(symbols, length(alphabet)).alias("runs"),
            _serial_correlation_p_value(symbols, length(alphabet)).alias("correlation"),
        )

    def combine_p_values(p_values: Column) -> Column:
        neg_log_product = -log(
            p_values.uniformity
            * p_values.balance
            * p_values.runs
            * p_values.correlation
        )
        return let(
            neg_log_product,
            lambda x: least(exp(-x) * (1 + x + x**2 / 2 + x**3 / 6), lit(1.0)),
        )

    def run_tests(normalized: Column, encoding: Column) -> Column:
        symbols = transform(
            split(normalized, ""),
            lambda character: instr(encoding.alphabet, character) - 1,
        )
        p_values = let(
            symbols,
            lambda indices: compute_p_values(normalized, encoding.alphabet, indices),
        )
        return let(
            p_values,
            lambda p: p.withField("p_value", combine_p_values(p)).withField(
                "encoding", encoding.encoding
            ),
        )

    candidates = (
        when(
            token.rlike(f"^{pattern}$"),
            struct(lit(name).alias("encoding"), lit(alphabet).alias("alphabet")),
        )
        for name, (alphabet, pattern) in ENCODINGS.items()
    )
    inferred = coalesce(*candidates)
    return let(
        translate(token, "-_", "+/"),
        lambda text: let(inferred, lambda encoding: run_tests(text, encoding)),
    )


def _uniformity_p_value(symbols: Column, alphabet_size: Column) -> Column:
    def sum_of_squared_counts(ordered: Column) -> Column:
        run_ends = F.filter(
            index_range(size(ordered)),
            lambda i: ~ordered[i].eqNullSafe(get(ordered, i + 1)),
        )
        counts = let(
            run_ends,
            lambda ends: transform(
                ends, lambda x, i: x - coalesce(get(ends, i - 1), lit(-1))
            ),
        )
        return total(transform(counts, lambda count: count.cast("long") * count))

    statistic = let(sort_array(symbols), sum_of_squared_counts) / size(
        symbols
    ) * alphabet_size - size(symbols)
    return _chi_squared_tail(statistic, alphabet_size - 1)


def _class_balance_p_value(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        expected = (
            regexp_count(alphabet, lit(pattern)) / length(alphabet) * length(token)
        )
        return let(
            expected,
            lambda e: when(
                e > 0, (regexp_count(token, lit(pattern)) - e) ** 2 / e
            ).otherwise(0),
        )

    n_classes = reduce(
        add, (alphabet.rlike(pattern).cast("int") for pattern in _CHARACTER_CLASSES)
    )
    return _chi_squared_tail(
        reduce(add, map(chi_squared_term, _CHARACTER_CLASSES)), n_classes - 1
    )


def _runs_p_value(symbols: Column, alphabet_size: Column) -> Column:
    def compute_p_value(bits: Column) -> Column:
        n = size(bits).cast("double")
        n_transitions = size(F.filter(bits, lambda bit, i: bit != get(bits, i + 1)))
        expected = let(
            size(F.filter(bits, lambda bit: bit)),
            lambda n_ones: 2 * n_ones * (n - n_ones) / n,
        )
        z = let(
            expected,
            lambda mean: try_divide(
                n_transitions - mean, sqrt(mean * (mean - 1) / (n - 1))
            ),
        )
        # The variance is zero if all symbols fall in one half of the alphabet, so use the probability of that outcome.
        return let(
            z,
            lambda z: when(z.isNull(), _clamp_p_value(F.pow(2, 1 - n))).otherwise(
                _two_sided_p_value(z)
            ),
        )

    return let(
        transform(symbols, lambda symbol: 2 * symbol >= alphabet_size), compute_p_value
    )


def _serial_correlation_p_value(symbols: Column, alphabet_size: Column) -> Column:
    def compute_p_value(centred: Column) -> Column:
        n_pairs = size(centred) - 1
        product_sum = total(
            transform(index_range(n_pairs), lambda i: centred[i] * centred[i + 1])
        )
        return _two_sided_p_value(
            try_divide(product_sum, (alphabet_size**2 - 1) / 3 * sqrt(n_pairs))
        )

    return let(
        transform(symbols, lambda symbol: 2 * symbol - (alphabet_size - 1)),
        compute_p_value,
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail using the Wilson-Hilferty cube-root normal approximation."""
    z = let(
        degrees_of_freedom,
        lambda k: (cbrt(statistic / k) - 1 + 2 / (9 * k)) / sqrt(2 / (9 * k)),
    )
    return _clamp_p_value(_normal_upper_tail(z))


def _two_sided_p_value(z: Column) -> Column:
    return _clamp_p_value(2 * _normal_upper_tail(F.abs(z)))


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the standard normal upper tail (Borjesson-Sundberg), accurate to within 0.3% for any ``z``."""

    def approximate_tail(x: Column) -> Column:
        tail_prob = (
            exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        )
        return when(x >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)


def _clamp_p_value(p_value: Column) -> Column:
    return least(greatest(p_value, lit(_MIN_P_VALUE)), lit(1.0))
