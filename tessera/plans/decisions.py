"""Jobs of the decision engine: scores, draws, decisions, rewards and policy learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import to_epoch_ms, ts_lit
from tessera.functions.constants import DAY_MS, POLICY_FEATURES, SAMPLE_AS_OF
from tessera.operators import bandit, rewards
from tessera.session import materialize
from tessera.sources import store
from tessera.sources.feature_store import policy_inputs
from tessera.sources.tables import events, read_table
from tessera.sources.versioned import append_version, read_version

DEFAULT_SEED = 42


def _profiles(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return policy_inputs(read_table(spark, data_dir, "feature_store"), as_of, POLICY_FEATURES)


def _policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bandit_policy")


def current_policy(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """The newest policy that a learning job stored before ``as_of``, else the given ``bandit_policy``."""
    stored = store.read_if_any(spark, store.table_path(spark, data_dir, "bandit_policy"))
    if stored is not None:
        earlier = stored.filter(F.col("version_ms") < F.lit(to_epoch_ms(as_of)))
        newest = earlier.agg(F.max("version_ms")).first()[0]
        if newest is not None:
            return earlier.filter(F.col("version_ms") == F.lit(newest)).select("arm", "arm_order", "weights", "alpha", "beta")
    return _policy(spark, data_dir)


def _logged_decisions(spark: SparkSession, data_dir: str, as_of_ms: int) -> DataFrame:
    """The given decision log and the decisions that campaigns stored before ``as_of``."""
    log = read_table(spark, data_dir, "decision_log")
    if (stored := store.read_if_any(spark, store.table_path(spark, data_dir, "decision_log"))) is not None:
        log = log.unionByName(stored.filter(F.col("version_ms") < F.lit(as_of_ms)).select(*log.columns))
    return log


def _logged_rewards(spark: SparkSession, data_dir: str, as_of_ms: int) -> DataFrame:
    """The given reward log and the rows that earlier runs appended to the store."""
    columns = ["decision_id", "arm_chosen", "reward", "created_at"]
    log = read_table(spark, data_dir, "reward_log").select(*columns)
    if (stored := store.read_if_any(spark, store.table_path(spark, data_dir, "reward_log"))) is not None:
        log = log.unionByName(stored.filter(F.col("version_ms") < F.lit(as_of_ms)).select(*columns))
    return log


def arm_scores(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Linear score of every arm for every unexpired feature vector."""
    return bandit.arm_scores(_profiles(spark, data_dir, as_of), bandit.read_policy(_policy(spark, data_dir)))


def normalized_arm_scores(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Arm scores on shifted and scaled features."""
    return bandit.arm_scores(
        _profiles(spark, data_dir, as_of), bandit.read_policy(_policy(spark, data_dir)), normalized=True
    )


def thompson_samples(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """One Beta draw per profile and arm, repeatable for ``seed``."""
    return bandit.thompson_samples(_profiles(spark, data_dir, as_of), bandit.read_policy(_policy(spark, data_dir)), seed)


def decide_arms(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """The chosen arm per profile with its linear score and draw, under the current policy."""
    return bandit.decide(_profiles(spark, data_dir, as_of), bandit.read_policy(current_policy(spark, data_dir, as_of)), seed)


def pending_decisions(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Decisions of the last 72 hours without a reward."""
    return rewards.pending_decisions(read_table(spark, data_dir, "decision_log"), read_table(spark, data_dir, "reward_log"), as_of)


def attribute_rewards(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Reward of every decision from the outcomes in its 72-hour window."""
    return rewards.attribute_rewards(read_table(spark, data_dir, "decision_log"), events(spark, data_dir), as_of).drop(
        "created_at"
    )


def decision_revenue(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Purchase revenue of the customer in each decision's 72-hour window (cut at ``as_of``)."""
    ds = materialize(
        rewards.distinct_decisions(read_table(spark, data_dir, "decision_log").filter(F.col("created_at") <= ts_lit(to_epoch_ms(as_of))))
    )
    revenue = rewards.window_revenue(ds, events(spark, data_dir), as_of)
    return ds.join(revenue, "decision_id").select("decision_id", "account_id", "customer_id", "arm_chosen", "revenue")


def update_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's Beta posterior after the logged rewards."""
    return bandit.update_posteriors(_policy(spark, data_dir), read_table(spark, data_dir, "reward_log")).select(
        "arm", "alpha", "beta"
    )


def arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, posterior, expected value and alpha share per arm."""
    return bandit.arm_stats(bandit.update_posteriors(_policy(spark, data_dir), read_table(spark, data_dir, "reward_log")))


def posterior_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's posterior after each UTC day of rewards."""
    return bandit.posterior_trajectory(_policy(spark, data_dir), read_table(spark, data_dir, "reward_log"))


def refit_weights(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Ridge-refitted weights per arm."""
    return bandit.refit_weights(
        _policy(spark, data_dir), read_table(spark, data_dir, "training_samples"), to_epoch_ms(as_of)
    ).select("arm", "weights", "rows_used")


def weight_drift(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """L2 distance between old and refitted weights per arm."""
    return bandit.weight_drift(
        bandit.refit_weights(_policy(spark, data_dir), read_table(spark, data_dir, "training_samples"), to_epoch_ms(as_of))
    )


def close_rewards(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Final rewards of closed, unrewarded decisions, appended to the reward log.

    The reward log is the given ``reward_log`` plus the rows earlier runs
    appended to the store.  This run's rows are written as the version of
    ``as_of``; a rerun for the same instant rewrites that version, so it adds
    nothing twice and returns the same rows.
    """
    as_of_ms = to_epoch_ms(as_of)
    path = store.table_path(spark, data_dir, "reward_log")
    log = _logged_rewards(spark, data_dir, as_of_ms)
    fresh = rewards.close_rewards(_logged_decisions(spark, data_dir, as_of_ms), log, events(spark, data_dir), as_of_ms)
    append_version(fresh, path, "created_at", "close_rewards")
    return read_version(spark, path, as_of_ms, fresh, "close_rewards")


def _settled_equations(spark: SparkSession, data_dir: str, samples: DataFrame, as_of_ms: int) -> DataFrame | None:
    """Normal equations of all samples that are a day old at ``as_of``; None if no earlier refit left any to build on.

    From then on a sample's weight no longer changes, so the sums of the last refit
    before ``as_of`` are taken over and only samples since then are added.  The number of
    samples in those sums is checked against the table's (which reads one column): if
    samples have arrived late, all are summed anew.  The sums are stored in any case.
    """
    until = as_of_ms - DAY_MS
    path = store.table_path(spark, data_dir, "sample_equations")
    stored, last = store.read_if_any(spark, path), None
    if stored is not None:
        last = stored.filter(F.col("version_ms") < F.lit(as_of_ms)).agg(F.max("version_ms")).first()[0]
    after = until if last is None else last - DAY_MS
    stamp = F.col("timestamp")
    before, now = samples.agg(*[F.count_if(stamp.isNull() | (stamp <= end)) for end in (after, until)]).first()
    earlier = None if last is None else stored.filter(F.col("version_ms") == F.lit(last))
    builds_on = earlier is not None and earlier.first()["samples_seen"] == before
    if builds_on:
        fresh = bandit.settled_equations(samples, until, after)
        sums = bandit.added_equations(fresh, earlier.select(*fresh.columns))
    else:
        sums = bandit.settled_equations(samples, until)
    stamped = sums.withColumn("samples_seen", F.lit(now)).withColumn("settled_at", ts_lit(as_of_ms))
    append_version(stamped, path, "settled_at", "refit_policy")
    return read_version(spark, path, as_of_ms, stamped, "refit_policy").select(*sums.columns) if builds_on else None


def refit_policy(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Posterior update plus weight refit, persisted as the new policy table.

    A refit reads the samples since the one before; older ones are in stored sums.
    """
    policy = _policy(spark, data_dir)
    arms = bandit.read_policy(policy)
    posterior = bandit.update_posteriors(policy, read_table(spark, data_dir, "reward_log"), arms).select("arm", "alpha", "beta")
    samples, as_of_ms = read_table(spark, data_dir, "training_samples"), to_epoch_ms(as_of)
    settled = _settled_equations(spark, data_dir, samples, as_of_ms)
    refit = bandit.refit_weights(policy, samples, as_of_ms, settled=settled).select("arm", "arm_order", "weights")
    new_policy = refit.join(posterior, "arm").select("arm", "arm_order", "weights", "alpha", "beta")
    return _store_policy(spark, data_dir, new_policy, as_of)


def _store_policy(spark: SparkSession, data_dir: str, policy: DataFrame, as_of) -> DataFrame:
    """Store ``policy`` as the version of ``as_of`` and read it back."""
    path = store.table_path(spark, data_dir, "bandit_policy")
    stamped = policy.withColumn("refit_at", ts_lit(to_epoch_ms(as_of)))
    append_version(stamped, path, "refit_at", "policy")
    return read_version(spark, path, to_epoch_ms(as_of), stamped, "policy").select("arm", "arm_order", "weights", "alpha", "beta")


def replay_policy(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Per account, what logged decisions earned, and what those earned that the policy agrees with."""
    log = read_table(spark, data_dir, "decision_log")
    outcomes = rewards.attribute_rewards(log, events(spark, data_dir), as_of)
    return bandit.replay_policy(log, outcomes, bandit.read_policy(_policy(spark, data_dir)))


def learn_from_decisions(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """One learning cycle: close open decisions, refit the policy on all outcomes, store it.

    Only rewards that this run closes move the posteriors, as earlier ones are in
    the policy already.  Rewards and policy are stored as the versions of
    ``as_of``, from which decisions at later instants go on; a rerun gives the
    same rows.
    """
    as_of_ms = to_epoch_ms(as_of)
    policy = materialize(current_policy(spark, data_dir, as_of))
    fresh = close_rewards(spark, data_dir, as_of)
    log = _logged_rewards(spark, data_dir, as_of_ms).unionByName(fresh.select("decision_id", "arm_chosen", "reward", "created_at"))
    samples = bandit.logged_samples(_logged_decisions(spark, data_dir, as_of_ms), log)
    refit = bandit.refit_weights(policy, samples, as_of_ms).select("arm", "arm_order", "weights", F.col("rows_used").alias("samples"))
    posterior = bandit.update_posteriors(policy, fresh).select("arm", "alpha", "beta")
    learnt = materialize(refit.join(posterior, "arm").select("arm", "arm_order", "weights", "alpha", "beta", "samples"))
    _store_policy(spark, data_dir, learnt.drop("samples"), as_of)
    return learnt
