"""Mixing sources to target weights by hierarchical budgeting.

Documents hang in a tree, such as domain, language and source. A budget of tokens enters at the
root and is split among children by weight. Where a child can't use its share, because all its
documents times the allowed epochs hold fewer tokens, the shortage goes to its siblings, again
by weight, and to the branches further up only when no sibling has room left. Each leaf then
reads its documents in a seeded random order, once for each epoch with another order, and takes
the prefix that fills its budget.

Only the token count of each leaf passes through the driver. The prefix of a leaf is found from
running sums over blocks of its random order, so that one leaf may hold most of the corpus.

Defined results: null branches are branches of their own. Documents without tokens cost nothing
and are taken in each full epoch, and with the prefix that they fall into. The document that
crosses the budget is the last one taken. Rows that are equal in all columns are taken
together. An empty table gives an empty result. A column named `epoch` is replaced.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.components import stored
from flowmart.llm.rows import packed, unpacked

BLOCK_BITS = 12

# Shares of the training mix. The crawl source is the bulk of any corpus, the curated ones are
# worth more for each token. Branches without an entry weigh 1.
BULK_SOURCES = ("src0",)
WEIGHTS = {
    ("crawl",): 0.25, ("curated",): 0.75,
    ("crawl", "en"): 0.6, ("crawl", "de"): 0.15, ("crawl", "fr"): 0.15, ("crawl", "es"): 0.1,
    ("curated", "en"): 0.55, ("curated", "de"): 0.15, ("curated", "fr"): 0.15, ("curated", "es"): 0.15,
}


def split_budget(budget: float, room: dict, weights: dict) -> dict:
    """`budget` by weight, no child above its room, what is over going to the others by weight."""
    given = dict.fromkeys(room, 0.0)
    open_to = {child for child in room if room[child] > 0 and weights[child] > 0}
    while open_to and budget > 1e-9:
        total = sum(weights[child] for child in open_to)
        full = {c for c in open_to if given[c] + budget * weights[c] / total >= room[c]}
        if not full:
            for child in open_to:
                given[child] += budget * weights[child] / total
            break
        for child in full:
            budget -= room[child] - given[child]
            given[child] = room[child]
        open_to -= full
    return given


def leaf_budgets(tokens: dict[tuple, int], total: float, weights: dict[tuple, float], epochs: int) -> dict:
    """The token budget of each leaf, given the tokens that each leaf has."""
    room: dict[tuple, float] = defaultdict(float)
    children: dict[tuple, set] = defaultdict(set)
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            room[leaf[:depth]] += n * epochs
            if depth:
                children[leaf[:depth - 1]].add(leaf[:depth])
    budgets = {(): min(total, room[()])}
    level = [()]
    while level:
        below = []
        for node in level:
            own = sorted(children[node], key=str)
            budgets |= split_budget(budgets[node], {c: room[c] for c in own}, {c: weights.get(c, 1.0) for c in own})
            below += own
        level = below
    return {leaf: budgets[leaf] for leaf in tokens}


def fitting_total(tokens: dict[tuple, int], weights: dict[tuple, float]) -> float:
    """The most tokens that the first level of branches can give by weight without repeating any."""
    have: dict[tuple, int] = defaultdict(int)
    for leaf, n in tokens.items():
        have[leaf[:1]] += n
    wanted = {branch: weights.get(branch, 1.0) for branch, n in have.items() if n}
    whole = sum(wanted.values())
    return min((have[branch] * whole / weight for branch, weight in wanted.items() if weight), default=0.0)


def mix(docs: DataFrame, path: dict[str, Column], tokens: Column, total: float | None = None,
        share: float | None = 1.0, weights: dict[tuple, float] = WEIGHTS, epochs: int = 1, seed: int = 1) -> DataFrame:
    """The documents of the mix with the `epoch`, from 0, that each is taken in.

    `path` gives the branch of a document on each level. The mix has `total` tokens, or `share`
    of all tokens there are, and each document up to `epochs` times. If both are None, it has as
    many as the weights of the first level allow with each document once.
    """
    columns = [docs[f"`{name}`"].cast("string") for name in docs.columns]
    rows = packed(docs, branch=F.struct(*[c.cast("string").alias(name) for name, c in path.items()]),
                  number=F.xxhash64(F.lit(seed), *columns), tokens=F.coalesce(tokens.cast("long"), F.lit(0)))
    light = stored(rows.select("branch", "number", "tokens"))
    counts = {tuple(r["branch"]): r["n"] for r in light.groupBy("branch").agg(F.sum("tokens").alias("n")).collect()}
    if total is None:
        total = fitting_total(counts, weights) if share is None else share * sum(counts.values())
    budgets = leaf_budgets(counts, total, weights, epochs)
    parts = [(leaf, epoch, budget - epoch * counts[leaf]) for leaf, budget in budgets.items()
             for epoch in range(epochs) if budget > epoch * counts[leaf]]
    plan = docs.sparkSession.createDataFrame(
        parts, f"branch {light.schema['branch'].dataType.simpleString()}, epoch int, budget double")
    taken = rows.join(F.broadcast(_last_taken(light, plan)), "branch")
    return unpacked(taken.where(F.col("last").isNull() | (_place() <= F.col("last"))), "epoch")


def _place() -> Column:
    """Where a document stands in its leaf's order of the epoch."""
    return F.xxhash64("epoch", "number")


def _last_taken(light: DataFrame, plan: DataFrame) -> DataFrame:
    """`plan` with the place of the document that fills each budget, null if all are taken.

    Sums over blocks of the order show in which block a budget ends; only the documents of that
    block are then summed one by one.
    """
    placed = light.join(F.broadcast(plan), "branch").select("branch", "epoch", "tokens", _place().alias("place"))
    placed = placed.withColumn("block", F.shiftright("place", 64 - BLOCK_BITS))
    leaf = ["branch", "epoch"]
    sums = placed.groupBy(*leaf, "block").agg(F.sum("tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*leaf).orderBy("block")) - F.col("n")
    ends = sums.select(*leaf, "block", "n", before.alias("before")).join(F.broadcast(plan), leaf).where(
        (F.col("before") < F.col("budget")) & (F.col("before") + F.col("n") >= F.col("budget")))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    last = placed.join(F.broadcast(ends), [*leaf, "block"]).select(
        *leaf, "place", "budget", running.alias("running")).where("running >= budget").groupBy(*leaf).agg(
        F.min("place").alias("last"))
    return plan.join(last, leaf, "left")


def words(text: str = "text") -> Column:
    """Length of a text in words, a measure of tokens that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def source_path() -> dict[str, Column]:
    """The tree of this corpus: crawl or curated, then language, then source."""
    crawled = F.col("source").isin(*BULK_SOURCES)
    return {"domain": F.when(crawled, "crawl").otherwise("curated"), "lang": F.col("lang"),
            "source": F.col("source")}


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix: as many tokens as the corpus has, split by weight, documents of sources
    that are short of tokens being read up to four times."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix(docs, source_path(), words(), epochs=4).select("doc_id", "epoch", "lang", "source")
