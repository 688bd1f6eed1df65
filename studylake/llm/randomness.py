"""Statistical tests of the null hypothesis that a token was drawn uniformly at random from its encoding's alphabet."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from studylake.llm.arrays import array_sum, bind_once

# The (pattern, alphabet) of each encoding, from narrowest to widest. Single-case tokens must contain a digit to
# count as base 32 or 36; otherwise any long word would match.
ENCODINGS = {
    "decimal": ("[0-9]+", digits),
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base 32": ("(?=.*[0-9])[A-Z2-7]+", ascii_uppercase + "234567"),
    "base 36": ("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper base 36": ("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base 62": ("[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base 64": ("[+/0-9A-Za-z]+", "+/" + digits + ascii_uppercase + ascii_lowercase),
    "URL-safe base 64": (
        "[-_0-9A-Za-z]+",
        "-_" + digits + ascii_uppercase + ascii_lowercase,
    ),
}
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^A-Za-z]")


def infer_alphabet(token: Column) -> Column:
    """Return the alphabet of the narrowest encoding that matches the token, or null if none matches."""
    return F.coalesce(
        *[
            F.when(token.rlike(rf"\A{pattern}\z"), alphabet)
            for pattern, alphabet in ENCODINGS.values()
        ]
    )


def randomness_p_value(token: Column) -> Column:
    """Return the combined p-value for a token of at least two characters. Small values indicate non-randomness.

    Returns null if the token matches no encoding. The tests are not independent, so they are combined with the
    Bonferroni correction, which remains valid under dependence.
    """

    def combine_p_values(alphabet: Column, deviations: Column) -> Column:
        p_values = [
            _symbol_uniformity_p_value(token, alphabet),
            _class_uniformity_p_value(token, alphabet),
            _runs_test_p_value(deviations),
            _serial_correlation_p_value(deviations, F.length(alphabet)),
        ]
        return F.least(F.least(*p_values) * len(p_values), F.lit(1.0))

    def compute_p_value(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        deviations = F.transform(
            F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - midpoint
        )
        return F.when(
            alphabet.isNotNull(),
            bind_once(
                deviations,
                lambda bound_deviations: combine_p_values(alphabet, bound_deviations),
            ),
        )

    return bind_once(infer_alphabet(token), compute_p_value)


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test for uniform symbol frequencies."""
    length = F.octet_length(token)
    n_symbols = F.octet_length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: length - F.octet_length(F.replace(token, symbol)),
    )
    terms = F.transform(
        counts, lambda count: _chi_squared_term(count, length / n_symbols)
    )
    return _chi_squared_tail(array_sum(terms), n_symbols - 1)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character classes, which has power even for tokens shorter than their alphabet."""

    def class_term(pattern: Column) -> Column:
        expected_fraction = F.regexp_count(alphabet, pattern) / F.length(alphabet)
        return _chi_squared_term(
            F.regexp_count(token, pattern), expected_fraction * F.length(token)
        )

    def compute_p_value(classes: Column) -> Column:
        return _chi_squared_tail(
            array_sum(F.transform(classes, class_term)),
            F.greatest(F.size(classes) - 1, F.lit(1)),
        )

    return bind_once(
        F.filter(
            F.lit(list(_CHARACTER_CLASSES)),
            lambda pattern: F.regexp_like(alphabet, pattern),
        ),
        compute_p_value,
    )


def _runs_test_p_value(deviations: Column) -> Column:
    """Apply a runs test to the symbols below and above the alphabet's midpoint."""
    n_pairs = F.size(deviations) - 1
    n_sign_changes = F.size(
        F.filter(_adjacent_products(deviations), lambda product: product < 0)
    )
    return 2 * _normal_tail(F.abs(2 * n_sign_changes - n_pairs) / F.sqrt(n_pairs))


def _serial_correlation_p_value(deviations: Column, n_symbols: Column) -> Column:
    """Test for lag-1 autocorrelation in the symbols' alphabet positions."""
    variance = (n_symbols * n_symbols - 1) / 12
    product_sum = array_sum(_adjacent_products(deviations))
    return 2 * _normal_tail(
        F.abs(product_sum) / variance / F.sqrt(F.size(deviations) - 1)
    )


def _adjacent_products(values: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.size(values) - 1), lambda i: values[i - 1] * values[i]
    )


def _chi_squared_term(observed: Column, expected: Column) -> Column:
    return F.pow(observed - expected, 2) / expected


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Return P(Z > `z`) for a standard normal Z, using the Börjesson-Sundberg approximation."""

    def survival_function(x: Column) -> Column:
        tail_probability = (
            F.exp(-x * x / 2)
            / F.sqrt(2 * F.pi())
            / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.when(x > 0, tail_probability).otherwise(1 - tail_probability)

    return bind_once(z, survival_function)
