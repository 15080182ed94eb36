"""Deterministic random sampling as SQL expressions.

Arguments and return values are SQL strings. All randomness comes from hashing ``key``, a list of
expressions, so a retried task produces the same samples.
"""

from __future__ import annotations

_SWAP_OR_NOT_ROUNDS = 48


def uniform(key: str) -> str:
    """Sample uniformly from the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({key}), 12) + 0.5D) / {float(1 << 52)}D)"


def sample_hypergeometric(
    total: str, successes: str, sample_size: str, key: str
) -> str:
    """Sample the number of successes in ``sample_size`` draws from ``total`` without replacement.

    Uses the Gumbel-max trick: each count is scored by its log probability plus Gumbel noise, and
    the highest score is selected. Counts far from the mean are skipped; by Hoeffding's bound,
    their combined probability is less than 1e-13.
    """
    mean = f"double({sample_size}) * ({successes}) / ({total})"
    radius = f"4 * sqrt({sample_size})"
    failures = f"(({total}) - ({successes}))"
    pmf_ratio = f"""double(({successes}) - k) * (({sample_size}) - k)
        / (double(k + 1) * ({failures} - ({sample_size}) + k + 1))"""
    score = f"race.log_weight - ln(-ln({uniform(f'{key}, k')}))"
    return f"""aggregate(
        sequence(greatest(0L, ({sample_size}) - {failures}, floor({mean} - {radius})),
                 least({sample_size}, {successes}, ceil({mean} + {radius}))),
        struct(0D AS log_weight, struct(double('-inf') AS bid, 0L AS count) AS best),
        (race, k) -> named_struct(
            'log_weight', race.log_weight + ln({pmf_ratio}),
            'best', greatest(race.best, named_struct('bid', {score}, 'count', k))),
        race -> race.best.count)"""


def count_sampled_before(index: str, total: str, sample_size: str, key: str) -> str:
    """Count the indices below ``index`` in a random sample from 0 to ``total - 1``.

    The range is bisected until ``index`` is on a boundary, and a hypergeometric draw splits the
    ``sample_size`` sampled indices between the halves. Calls with the same ``key`` see the same
    sample, so the differences at the boundaries of adjacent groups form a single multivariate
    hypergeometric draw, even though each group computes its count independently.
    """
    width = "span.high - span.low"
    half_width = "((span.high - span.low) div 2)"
    lower_count = sample_hypergeometric(
        width, half_width, "span.inside", f"{key}, span.low, span.high"
    )
    return f"""aggregate(
        sequence(0, int(log2({total}))),
        named_struct('low', 0L, 'high', bigint({total}), 'inside', bigint({sample_size}), 'before', 0L),
        (span, step) -> if({index} IN (span.low, span.high), span, transform(array({lower_count}), lower ->
            if({index} < span.low + {half_width},
               named_struct('low', span.low, 'high', span.low + {half_width},
                            'inside', lower, 'before', span.before),
               named_struct('low', span.low + {half_width}, 'high', span.high,
                            'inside', span.inside - lower, 'before', span.before + lower)))[0]),
        span -> span.before + if({index} = span.high, span.inside, 0L))"""


def permute_index(index: str, size: str, key: str) -> str:
    """Map ``index`` through a random permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012).
    """
    partner = f"pmod(pmod(xxhash64({key}, step), {size}) - x, {size})"
    should_swap = f"xxhash64({key}, step, greatest(x, {partner})) < 0"
    return f"""aggregate(sequence(1, {_SWAP_OR_NOT_ROUNDS}), bigint({index}),
        (x, step) -> if({should_swap}, {partner}, x))"""
