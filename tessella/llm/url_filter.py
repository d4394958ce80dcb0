"""Allow or block web addresses: by rules where one fits, else by a learned judgement of the URL.

The judgement is a logistic regression on hashed character n-grams of host and path, trained
from a small labelled table. Both features and scores are SQL expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 4096
SIZES = (3, 4, 5)  # characters of an n-gram
BLOCK_FROM = 0.5  # probability
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path, verdict): holds for the host and its subdomains, and for paths that start so.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Labelled addresses to learn from: hosts of betting, pill, adult, tracking and link-farm sites
# against those of papers, schools, shops, forums, offices and personal pages.
BLOCKED = """
casino-royal.org/play casino-online.net/en/1 best-casino.org/slots/ casino-bonus.net/ m.casino-slots.org/en/7
free-bets.org/en/ sport-bets.net/odds bets-online.org/today online-betting.net/live free-spins.org/en/22
poker-win.org/ win-money.net/now big-win.org/lotto jackpot-win.net/en/3 www.lucky-win.org/de/12
cheap-pills.org/order pills-shop.net/en/4 www.diet-pills.org/buy cheap-meds.net/ viagra-cheap.org/fr/9
adult-video.org/ adult-chat.net/en/ xxx-adult.org/cams porn-tube.net/1 www.sex-cams.org/live adult-dating.org/es/8
ads-server.org/click track-ads.net/pixel ad-track.org/en/8 click-track.net/r tracker-ads.org/banner ads-click.net/de/5
spam-links.org/ link-farm.net/en/5 seo-farm.org/links spam-site.net/page farm-links.org/2 www.spam-blog.org/fr/31
free-loans.org/apply quick-cash.net/ cheap-watches.org/replica free-download-crack.net/key payday-loans.org/en/6
""".split()
ALLOWED = """
www.daily-news.org/en/12 news.city-paper.net/2020/05 weather-today.org/de/ www.museum.org/visit library.net/en/7
university.org/courses/31 blog.garden.org/roses m.recipes.net/en/44 cooking.org/soup/ history.net/fr/9
www.science-journal.org/articles/8 maps.travel.net/italy train-times.org/ health-office.net/en/2 hospital.org/contact
forum.cycling.org/t/77 music-school.net/ www.theatre.org/tickets books.org/en/15 archive.net/texts/100
blog.anna.org/2019 m.football.net/en/3 www.school.org/es/6 code-docs.org/guide docs.software.net/api
city-council.org/de/21 parks.net/trails www.bakery.org/ farmers-market.org/en/ photo-club.net/gallery
astronomy.org/stars wiki.org/en/moon www.law-review.net/2 www.nature-trust.org/birds theory.net/en/51
the-times.org/en/9 m.thesis.org/fr/18 www.other-side.net/de/4 interior.org/en/700 nation.org/en/685
""".split()


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls; ``rules`` is a short list."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return rule, verdict


def url_grams(host: Column, path: Column) -> Column:
    """Buckets of the distinct character n-grams of host and path, each kept apart from the other."""
    def grams(text: Column, size: int) -> Column:
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - (size - 1)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.substring(text, i, F.lit(size)))

    # Digits say which page it is, not what kind of page.
    texts = (F.concat(F.lit("<"), host, F.lit(">")), F.concat(F.lit("|"), F.regexp_replace(path, "[0-9]+", "0"), F.lit("|")))
    every = F.concat(*[grams(text, size) for text in texts for size in SIZES])
    return F.array_distinct(F.transform(every, lambda g: F.pmod(F.xxhash64(g), F.lit(BUCKETS)).cast("int")))


def train_url_weights(labelled: DataFrame) -> list[float]:
    """Weights of the n-gram buckets, then the intercept, from rows (url, blocked 0 or 1).

    Meant for a small table; rows without url or label are left out. A table without both labels
    can't be learned from and raises ValueError.
    """
    rows = labelled.where("url is not null and blocked is not null")
    if rows.select("blocked").distinct().count() < 2:
        raise ValueError("the labelled URLs need both blocked and allowed ones")
    grams = url_grams(host_of(F.col("url")), path_of(F.col("url")))
    buckets = F.sequence(F.lit(0), F.lit(BUCKETS - 1))
    flags = F.transform(buckets, lambda b: F.array_contains(F.col("grams"), b).cast("double"))
    vectors = rows.select("blocked", grams.alias("grams")).select(
        F.col("blocked").cast("double").alias("label"), array_to_vector(flags).alias("features")
    )
    model = LogisticRegression(regParam=0.01, standardization=False).fit(vectors)
    return [*model.coefficients.toArray().tolist(), model.intercept]


def blocked_probability(host: Column, path: Column, weights: list[float]) -> Column:
    """Probability that an address should be blocked, by trained weights."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(url_grams(host, path), F.lit(weights[-1]), lambda sum_, b: sum_ + F.get(table, b))
    return 1 / (1 + F.exp(-total))


def judge_urls(pages: DataFrame, labelled: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with a struct column ``url_filter``: host, path, rule, verdict, blocked_probability.

    A null url, or one without ``://``, has an empty host and path, fits no rule, and is judged by
    the model like any other. Repeated rows stay and get the same verdict; an empty table stays
    empty; an input column named ``url_filter`` is replaced.
    """
    weights = train_url_weights(labelled)
    rule, verdict = fitting_rule(F.col("_parts.host"), F.col("_parts.path"), rules)
    parts = pages.withColumn("_parts", F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")))
    scored = parts.withColumn("_p", blocked_probability(F.col("_parts.host"), F.col("_parts.path"), weights))
    learned = F.when(F.col("_p") >= BLOCK_FROM, "block").otherwise("allow")
    return scored.withColumn(
        "url_filter",
        F.struct("_parts.host", "_parts.path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
                 F.col("_p").alias("blocked_probability")),
    ).drop("_parts", "_p")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses of this module as rows (url, blocked)."""
    rows = [(f"https://{u}", 1) for u in BLOCKED] + [(f"https://{u}", 0) for u in ALLOWED]
    return spark.createDataFrame(rows, "url string, blocked int")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, labelled_urls(spark)).select("page_id", "url_filter.*")
