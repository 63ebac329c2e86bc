"""Divergence metrics between two distributions given as counts per bin or category."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, log, size, transform, when, zip_with

from openbell.functions.arrays import array_sum

# Pseudocount added to every bin to avoid log(0) for empty bins.
SMOOTHING = 0.5


def smoothed_proportion(count: Column, total: Column, n_bins: Column) -> Column:
    """Return a bin's proportion of the total count, with additive smoothing."""
    return (count + SMOOTHING) / (total + SMOOTHING * n_bins)


def psi_term(p: Column, q: Column) -> Column:
    """Return one bin's contribution to the population stability index (PSI)."""
    return (q - p) * log(q / p)


def js_term(p: Column, q: Column) -> Column:
    """Return one bin's contribution to the Jensen-Shannon divergence, in nats."""
    mixture = (p + q) / 2
    return (p * log(p / mixture) + q * log(q / mixture)) / 2


def gap(p: Column, q: Column) -> Column:
    """Return the absolute difference between a bin's two proportions."""
    return F.abs(q - p)


def smoothed_proportions(counts: Column, total: Column) -> Column:
    """Return a histogram's smoothed proportions, or null if it is empty."""
    smoothed = transform(
        counts, lambda count: smoothed_proportion(count, total, size(counts))
    )
    return when(total > 0, smoothed)


def divergence_metrics(expected: Column, observed: Column) -> dict[str, Column]:
    """Compute psi, js, linf and chi2_per_row for two proportion arrays; null if either is null."""

    def per_bin(term: Callable[[Column, Column], Column]) -> Column:
        return zip_with(expected, observed, term)

    return {
        "psi": array_sum(per_bin(psi_term)),
        "js": array_sum(per_bin(js_term)),
        "linf": array_max(per_bin(gap)),
        "chi2_per_row": array_sum(per_bin(lambda p, q: (q - p) * (q - p) / p)),
    }
