"""Experiment design jobs: influence sets, conflict-free arms, targeting lists, balance and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.operators import design, geo, running, sales, stores
from storelift.plans.geography import STD_STORES_CTE, expansion_sql
from storelift.plans.sql_parts import ARMS_CTE, CAMPAIGN_SALES_CTE, RATES_CTE, with_ctes
from storelift.session import ensure_checkpoint_dir, scratch_dir
from storelift.tables import Tables


def _radii(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "test_radius", "control_radius")


def _wide_expansion(t: Tables, campaigns: DataFrame) -> DataFrame:
    """Store × ZIP pairs out to the largest radius any campaign uses."""
    widest = campaigns.select(F.max(F.greatest("test_radius", "control_radius"))).first()[0]
    return geo.expand_stores_to_zips(stores.distinct_stores(t.store_list), t.zip_points, t.zip_denylist,
                                     float(widest or 0))


def _history_scores(t: Tables, campaigns: DataFrame) -> DataFrame:
    rows = sales.campaign_sales(campaigns, t.pos_weekly, periods=("history",), by_store=True)
    return sales.store_weekly_rate(rows, by_week=True).select("campaign_id", "store_id", F.col("avg_sales").alias("score"))


def _influence(t: Tables, campaigns: DataFrame) -> DataFrame:
    return design.influence_sets(_history_scores(t, campaigns), _wide_expansion(t, campaigns), _radii(campaigns))


def run_influence_sets(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the influence sets as JSON, one folder for each campaign, and return them as read back."""
    t = Tables(spark, folder)
    _influence(t, t.campaigns).repartition("campaign_id").write.mode("errorifexists").partitionBy("campaign_id").json(f"{out_dir}/influence_sets")
    return spark.read.json(f"{out_dir}/influence_sets", schema="store_id string, score double, "
                           "test_influence array<string>, control_influence array<string>, campaign_id bigint")


def influence_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign store: history score and the valid ZIPs a test or control assignment would target."""
    written = run_influence_sets(spark, folder, scratch_dir(spark, "influence"))
    return written.select("campaign_id", "store_id", "score", "test_influence", "control_influence")


def _influence_sql() -> str:
    return with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, STD_STORES_CTE, expansion_sql(None)) + """,
sc AS (SELECT campaign_id, store_id, avg_sales AS score FROM rates WHERE period = 'history'),
x AS (SELECT sc.campaign_id, sc.store_id, sc.score, c.test_radius, c.control_radius, e.zipcode_expanded, e.radius,
             e.is_original_zipcode, e.validated
      FROM sc JOIN campaigns c ON sc.campaign_id = c.campaign_id JOIN expansion e ON e.store_id = sc.store_id),
infl AS (
  SELECT campaign_id, store_id, score,
    coalesce(list_sort(list_distinct(list(zipcode_expanded) FILTER (WHERE validated AND (radius <= test_radius
             OR is_original_zipcode)))), []) AS test_influence,
    coalesce(list_sort(list_distinct(list(zipcode_expanded) FILTER (WHERE validated AND (radius <= control_radius
             OR is_original_zipcode)))), []) AS control_influence
  FROM x GROUP BY campaign_id, store_id, score)"""


INFLUENCE_SETS_SQL = _influence_sql() + " SELECT * FROM infl WHERE len(control_influence) > 0"


def assign_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Conflict-free test/control split of each campaign's scored stores, balancing size and score."""
    t = Tables(spark, folder)
    return design.assign_groups(_influence(t, t.campaigns), t.campaigns.select("campaign_id", "test_share"))


def zip_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """ZIPs that past arm files target from both arms of a campaign."""
    t = Tables(spark, folder)
    return design.zip_conflicts(t.arm_members, sales.store_arms(t.arm_members))


ZIP_CONFLICTS_SQL = with_ctes(ARMS_CTE) + """
SELECT m.campaign_id, m.zipcode_expanded,
       COUNT(DISTINCT m.store_id) FILTER (WHERE a.group_name = 'test') AS test_stores,
       COUNT(DISTINCT m.store_id) FILTER (WHERE a.group_name = 'control') AS control_stores
FROM arm_members m JOIN arms a ON m.campaign_id = a.campaign_id AND m.store_id = a.store_id
WHERE m.zipcode_expanded IS NOT NULL
GROUP BY m.campaign_id, m.zipcode_expanded HAVING test_stores > 0 AND control_stores > 0"""


def targeting_package(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and arm, the distinct target ZIPs in the ad platform's format, written with the store lists."""
    return run_targeting(spark, folder, scratch_dir(spark, "targeting"))


TARGETING_PACKAGE_SQL = with_ctes(ARMS_CTE, STD_STORES_CTE, expansion_sql(None)) + """
SELECT DISTINCT a.campaign_id, a.group_name, e.zipcode_expanded AS zipcode, 'US/' || e.zipcode_expanded AS zipcode_formatted
FROM arms a JOIN campaigns c ON a.campaign_id = c.campaign_id JOIN expansion e ON e.store_id = a.store_id
WHERE e.validated AND (e.radius <= CASE WHEN a.group_name = 'control' THEN c.control_radius ELSE c.test_radius END
                       OR e.is_original_zipcode)"""


def run_targeting(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write per-group store lists (store × ZIP rows) and per-group ZIP lists of past arm files."""
    t = Tables(spark, folder)
    rows = design.targeting_rows(sales.store_arms(t.arm_members), _wide_expansion(t, t.campaigns), _radii(t.campaigns))
    rows.write.mode("errorifexists").partitionBy("campaign_id", "group_name").parquet(f"{out_dir}/store_zip_lists")
    lists = spark.read.schema(rows.schema).parquet(f"{out_dir}/store_zip_lists")
    package = design.targeting_package(lists)
    package.write.mode("errorifexists").partitionBy("campaign_id", "group_name").csv(f"{out_dir}/zip_lists", header=True)
    return package


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Stores, store share, score sum and mean per campaign arm of past arm files."""
    t = Tables(spark, folder)
    return design.split_balance(sales.store_arms(t.arm_members), _history_scores(t, t.campaigns))


SPLIT_BALANCE_SQL = with_ctes(CAMPAIGN_SALES_CTE, RATES_CTE, ARMS_CTE) + """,
sc AS (SELECT campaign_id, store_id, avg_sales AS score FROM rates WHERE period = 'history'),
r AS (SELECT a.campaign_id, a.store_id, a.group_name, sc.score FROM arms a
      LEFT JOIN sc ON a.campaign_id = sc.campaign_id AND a.store_id = sc.store_id),
tot AS (SELECT campaign_id, COUNT(DISTINCT store_id) AS n FROM arms GROUP BY campaign_id)
SELECT r.campaign_id, r.group_name, COUNT(DISTINCT r.store_id) AS stores,
       COUNT(DISTINCT r.store_id) / MAX(tot.n) AS store_share, SUM(score) AS score_sum, AVG(score) AS score_mean
FROM r JOIN tot ON r.campaign_id = tot.campaign_id GROUP BY r.campaign_id, r.group_name"""


def group_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly store sales per arm over each campaign's history, per week and overall."""
    t = Tables(spark, folder)
    rows = sales.campaign_sales(t.campaigns, t.pos_weekly, periods=("history",))
    return design.group_baseline(rows, sales.store_arms(t.arm_members))


GROUP_BASELINE_SQL = with_ctes(CAMPAIGN_SALES_CTE, ARMS_CTE) + """,
sw AS (SELECT cs.campaign_id, a.group_name, cs.store_id, cs.week,
              SUM(CAST(coalesce(cs.sales_dollars, 0) AS DECIMAL(18,2))) AS s
       FROM campaign_sales cs JOIN arms a ON cs.campaign_id = a.campaign_id AND cs.store_id = a.store_id
       WHERE cs.period = 'history' GROUP BY ALL)
SELECT campaign_id, group_name, week, CAST(SUM(s) AS DOUBLE) / COUNT(*) AS mean_sales FROM sw GROUP BY ALL
UNION ALL
SELECT campaign_id, group_name, NULL, CAST(SUM(s) AS DOUBLE) / COUNT(*) FROM sw GROUP BY campaign_id, group_name"""


def arm_population_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and arm of past arm files: distinct targeted ZIPs, their population and its share.

    The reach counterpart of the score balance: a split can match scores and
    still target very different populations. A store's arm is control if it
    has any control row; unknown or null populations count as 0.
    """
    t = Tables(spark, folder)
    arms = sales.store_arms(t.arm_members)
    rows = (t.arm_members.filter(F.col("zipcode_expanded").isNotNull())
            .select("campaign_id", "store_id", F.col("zipcode_expanded").alias("zipcode"))
            .join(arms, ["campaign_id", "store_id"])
            .select("campaign_id", "group_name", "zipcode").distinct())
    with_pop = geo.zip_attributes(rows, t.zip_points)
    per_arm = with_pop.groupBy("campaign_id", "group_name").agg(
        F.count("*").alias("zips"), F.sum("population_count").alias("population"))
    totals = per_arm.groupBy("campaign_id").agg(F.sum("population").alias("_all"))
    return per_arm.join(F.broadcast(totals), "campaign_id").select(
        "campaign_id", "group_name", "zips", "population",
        F.try_divide(F.col("population").cast("double"), F.col("_all").cast("double")).alias("population_share"))


ARM_POPULATION_BALANCE_SQL = with_ctes(ARMS_CTE) + """,
r AS (SELECT DISTINCT m.campaign_id, a.group_name, m.zipcode_expanded AS zipcode
      FROM arm_members m JOIN arms a ON m.campaign_id = a.campaign_id AND m.store_id = a.store_id
      WHERE m.zipcode_expanded IS NOT NULL),
p AS (SELECT r.campaign_id, r.group_name, COUNT(*) AS zips, SUM(CAST(coalesce(z.population_count, 0) AS BIGINT)) AS population
      FROM r LEFT JOIN zip_points z ON r.zipcode = z.zipcode GROUP BY r.campaign_id, r.group_name)
SELECT campaign_id, group_name, zips, population,
       CASE WHEN SUM(population) OVER (PARTITION BY campaign_id) = 0 THEN NULL
            ELSE population::DOUBLE / SUM(population) OVER (PARTITION BY campaign_id) END AS population_share
FROM p"""


def run_design(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Design every campaign and write its artefacts under ``out_dir``.

    Writes influence sets as JSON per campaign, the assignment, per-group
    store lists (store × ZIP rows) and ZIP lists, the balance report and the
    group baselines. Returns the assignment as read back from its table.
    """
    t = Tables(spark, folder)
    influence = run_influence_sets(spark, folder, out_dir)
    assignment = design.assign_groups(influence, t.campaigns.select("campaign_id", "test_share"))
    assignment.write.mode("errorifexists").parquet(f"{out_dir}/assignment")
    assignment = spark.read.parquet(f"{out_dir}/assignment")
    arms = assignment.select("campaign_id", "store_id", "group_name")
    rows = design.targeting_rows(arms, _wide_expansion(t, t.campaigns), _radii(t.campaigns))
    rows.write.mode("errorifexists").partitionBy("campaign_id", "group_name").parquet(f"{out_dir}/store_zip_lists")
    design.targeting_package(spark.read.parquet(f"{out_dir}/store_zip_lists")).write.mode("errorifexists").partitionBy(
        "campaign_id", "group_name").csv(f"{out_dir}/zip_lists", header=True)
    design.split_balance(arms, assignment.select("campaign_id", "store_id", "score")).write.mode("errorifexists").parquet(
        f"{out_dir}/balance")
    history = sales.campaign_sales(t.campaigns, t.pos_weekly, periods=("history",))
    design.group_baseline(history, arms).write.mode("errorifexists").parquet(f"{out_dir}/baselines")
    return assignment


def design_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Design every campaign end to end into a fresh folder and return the assignment."""
    out = run_design(spark, folder, scratch_dir(spark, "design"))
    return out.select("campaign_id", "store_id", "group_name", "score", "within_tolerance")


def run_joint_design(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Design every planned experiment over all its chains and write its lists per chain and group.

    Planned campaigns that share a name are one experiment. Writes the
    assignment, store lists (store × ZIP rows), ZIP lists and the balance of
    size and score. Returns the assignment as read back from its table.
    """
    t = Tables(spark, folder)
    plans = t.planned_campaigns
    settings = plans.select("campaign_id", F.col("campaign_name").alias("experiment"), "test_share")
    chains = plans.select("campaign_id", "retailer")
    design.assign_jointly(_influence(t, plans), settings).write.mode("errorifexists").parquet(f"{out_dir}/assignment")
    assignment = spark.read.parquet(f"{out_dir}/assignment")
    arms = assignment.select("campaign_id", "store_id", "group_name")
    rows = design.targeting_rows(arms, _wide_expansion(t, plans), _radii(plans)).join(chains, "campaign_id")
    by = ["campaign_id", "retailer", "group_name"]
    rows.repartition(*by).write.mode("errorifexists").partitionBy(*by).parquet(f"{out_dir}/store_zip_lists")
    zips = design.targeting_package(spark.read.parquet(f"{out_dir}/store_zip_lists")).join(chains, "campaign_id")
    zips.repartition(*by).write.mode("errorifexists").partitionBy(*by).csv(f"{out_dir}/zip_lists", header=True)
    balance = design.split_balance(arms, assignment.select("campaign_id", "store_id", "score")).join(chains, "campaign_id")
    balance.write.mode("errorifexists").parquet(f"{out_dir}/balance")
    return assignment


def design_joint_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Split the stores of all chains of each planned experiment together, into a fresh folder, and return the assignment."""
    out = run_joint_design(spark, folder, scratch_dir(spark, "joint-design"))
    return out.select("campaign_id", "store_id", "group_name", "score", "within_tolerance")


def run_design_around(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Split the stores of every plan that hasn't started around the ZIPs that running campaigns of its brand hold.

    Writes the assignment and, per plan and group, store lists (store × ZIP rows) and
    ZIP lists. Returns the assignment as read back from its table.
    """
    t = Tables(spark, folder)
    plans = t.planned_campaigns.join(t.campaigns, "campaign_id", "left_anti")
    held = running.held_zips(plans, t.campaigns, t.arm_members, sales.store_arms(t.arm_members))
    split = running.assign_around(_influence(t, plans), held, plans.select("campaign_id", "test_share"))
    split.write.mode("errorifexists").parquet(f"{out_dir}/assignment")
    assignment = spark.read.parquet(f"{out_dir}/assignment")
    arms = assignment.where("group_name <> 'skipped'").select("campaign_id", "store_id", "group_name")
    by = ["campaign_id", "group_name"]
    rows = design.targeting_rows(arms, _wide_expansion(t, plans), _radii(plans))
    rows.repartition(*by).write.mode("errorifexists").partitionBy(*by).parquet(f"{out_dir}/store_zip_lists")
    zips = design.targeting_package(spark.read.schema(rows.schema).parquet(f"{out_dir}/store_zip_lists"))
    zips.repartition(*by).write.mode("errorifexists").partitionBy(*by).csv(f"{out_dir}/zip_lists", header=True)
    return assignment


def design_around_running_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Split planned campaigns while ZIPs that running campaigns of the brand hold stay in their arm; skip the fewest stores."""
    return run_design_around(spark, folder, scratch_dir(spark, "design-around"))


# Settings that a planner can choose from for every planned campaign.
TEST_RADII, CONTROL_RADII, TEST_SHARES = (2, 5), (5, 10), (0.7, 0.8)


def run_candidate_splits(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Split every planned campaign by each choice of settings; write all assignments, and return the ranked splits."""
    t = Tables(spark, folder)
    settings = design.candidate_settings(t.planned_campaigns, TEST_RADII, CONTROL_RADII, TEST_SHARES)
    assignment = design.assign_candidates(_history_scores(t, t.planned_campaigns), _wide_expansion(t, settings), settings)
    assignment.write.mode("errorifexists").parquet(f"{out_dir}/assignments")
    return design.rank_candidates(spark.read.parquet(f"{out_dir}/assignments"))


def rank_candidate_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Several radii and test shares for every planned campaign, ranked by how well stores and sales balance."""
    ranked = run_candidate_splits(spark, folder, scratch_dir(spark, "candidate-splits"))
    return ranked.withColumnRenamed("plan", "campaign_id").drop("candidate")


def arm_blocks_by_radius(spark: SparkSession, folder: str) -> DataFrame:
    """For every store of a planned campaign, the test radius that binds it to the arm of a smaller store id, and through which ZIP."""
    t = Tables(spark, folder)
    plans = t.planned_campaigns
    ensure_checkpoint_dir(spark)
    stores_of = _influence(t, plans).select("campaign_id", "store_id").checkpoint()
    radii = plans.select("campaign_id", "control_radius")
    found = design.blocks_by_radius(design.tie_stars(stores_of, _wide_expansion(t, plans), radii), radii)
    return stores_of.join(found, ["campaign_id", "store_id"], "left").select(
        "campaign_id", "store_id", "radius", "block", "near_store_id", "far_store_id", "zipcode")
