"""Detect star count jumps that suggest bought or purged stars rather than organic growth.

Organic growth adds forks as well as stars and decays over several days. Bought stars arrive in a
single spike without forks, and are often removed by the host later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    median,
    struct,
    when,
    zeroifnull,
)

from snapmart.plans.staging import daily_gains, latest_repos, repo_days_window

# Minimum deviation from a repo's baseline gain for a jump, in stars and as a share of its stars.
MIN_JUMP_STARS = 25
MIN_JUMP_SHARE = 0.05
# Forks are flat if actual/expected gain by the next snapshot is too low and enough were expected.
MIN_FORK_GAIN_RATIO = 0.25
MIN_EXPECTED_FORKS = 4
# Prior weight, in stars, for smoothing a repo's fork-to-star ratio towards the overall ratio. The
# overall ratio is smoothed towards the default in the same way.
PRIOR_STARS = 500
DEFAULT_FORKS_PER_STAR = 0.1
# An increase is abrupt if the previous and next days each gained less than this share of it.
MIN_POST_JUMP_GAIN_RATIO = 0.05
# An increase is reversed if at least this share of it is later lost.
MIN_REVERSAL_SHARE = 0.5


def _forks_per_star(forks: Column, stars: Column, prior: float) -> Column:
    return (forks + prior * PRIOR_STARS) / (stars + PRIOR_STARS)


def _overall_forks_per_star(raw_repos: DataFrame) -> float:
    forks, stars = (zeroifnull(F.sum(name)) for name in ("forks", "stars"))
    valid_repos = latest_repos(raw_repos).dropna(subset="forks")
    return valid_repos.agg(
        _forks_per_star(forks, stars, DEFAULT_FORKS_PER_STAR)
    ).first()[0]


def _daily_gains_with_context(raw_repos: DataFrame) -> DataFrame:
    """Return daily gains with their `excess` over baseline and earlier and later repo metrics."""
    window = repo_days_window()
    gap_days = datediff("snapshot_date", "prev_date")
    reverse_window = Window.partitionBy("repo_id").orderBy(desc("snapshot_date"))
    baseline = greatest(
        median("delta_per_day").over(Window.partitionBy("repo_id")), lit(0)
    )
    adjacent_gain = greatest(
        lag("delta_per_day").over(window), lead("delta_per_day").over(window)
    )
    return daily_gains(raw_repos, "full_name", "forks").withColumns(
        {
            "stars_before": col("stars") - col("star_delta"),
            "excess": col("star_delta") - baseline * gap_days,
            "forks_before": lag("forks").over(window),
            "forks_after": last("forks").over(window.rowsBetween(0, 1)),
            "is_latest": lead("snapshot_date").over(window).isNull(),
            "gain_beside": when(
                (gap_days == 1) & (lead(gap_days).over(window) == 1), adjacent_gain
            ),
            "later_low": F.min("stars").over(reverse_window),
        }
    )


def _fake_star_signals(overall_forks_per_star: float) -> Column:
    """Return the comma-separated names of the fake-star signals that an increase triggers."""
    star_delta = col("star_delta")
    rate = _forks_per_star(
        col("forks_before"), col("stars_before"), overall_forks_per_star
    )
    expected_forks = rate * col("excess")
    fork_delta = col("forks_after") - col("forks_before")
    signals = {
        "forks_flat": (expected_forks >= MIN_EXPECTED_FORKS)
        & (fork_delta < expected_forks * MIN_FORK_GAIN_RATIO),
        "abrupt": col("gain_beside") < star_delta * MIN_POST_JUMP_GAIN_RATIO,
        "reversed": col("stars") - col("later_low") >= star_delta * MIN_REVERSAL_SHARE,
    }
    return concat_ws(
        ",", *[when(condition, name) for name, condition in signals.items()]
    )


def detect_suspicious_jumps(raw_repos: DataFrame) -> DataFrame:
    """Return star jumps that trigger at least one signal, with their `verdict` and `signals`.

    An increase in a repo's latest snapshot is evaluated on that day's forks only, so its verdict
    is `provisional`: it is cleared if the next snapshot shows enough new forks.
    """
    star_delta = col("star_delta")
    threshold = greatest(col("stars_before") * MIN_JUMP_SHARE, lit(MIN_JUMP_STARS))
    signals = when(-star_delta >= threshold, "mass_removal").when(
        col("excess") >= threshold,
        _fake_star_signals(_overall_forks_per_star(raw_repos)),
    )
    jumps = _daily_gains_with_context(raw_repos).select(
        "repo_id",
        "full_name",
        when(star_delta < 0, "purged").otherwise("bought").alias("verdict"),
        signals.alias("signals"),
        (col("is_latest") & (star_delta > 0)).alias("provisional"),
        col("snapshot_date").alias("jump_date"),
        "stars_before",
        "star_delta",
    )
    return jumps.filter(col("signals") != "")


def detect_suspicious_repos(raw_repos: DataFrame) -> DataFrame:
    """Return each flagged repo's largest suspicious jump and its count of suspicious jumps."""
    jumps = detect_suspicious_jumps(raw_repos)
    largest = max_by(struct(*jumps.columns), struct(F.abs("star_delta"), "jump_date"))
    return (
        jumps.groupBy("repo_id")
        .agg(largest.alias("largest"), count("*").alias("suspicious_jumps"))
        .select("largest.*", "suspicious_jumps")
    )
