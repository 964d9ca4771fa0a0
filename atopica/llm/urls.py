"""URL filter: rules for hosts and paths, and a logistic model for the urls no rule covers.

The model is a logistic regression on hashed character n-grams of host and path, fitted with MLlib on
a small labelled table of urls. Parsing, rules, features and scores are DataFrame expressions and ML
transformers, so nothing leaves the JVM.

Odd input: a null url, or one without ``://``, has an empty host and path, which no rule fits; the model
judges it as it does any other (no n-grams: the model's base rate). Repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path, verdict) of each rule.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Hosts whose urls are labelled 1 (block): gambling, pills, adult, advertising and link farms.
BLOCKED_HOSTS = """
casino-royal.test online-casino.test win-casino-now.test slots-jackpot.test poker-win.test
sports-bets.test best-betting.test free-spins.test lucky-bets.test bets-online.test
buy-pills.test pills-online.test pharmacy-cheap.test cheap-meds.test diet-pills.test
adult-video.test xxx-adult.test adult-chat.test adult-dating.test sex-adult.test
track-ads.test ads-server.test click-ads.test banner-ads.test ad-tracker.test
link-farm.test seo-spam.test content-farm.test spam-links.test farm-links.test
free-money.test cheap-loans.test replica-watches.test win-prize.test cheap-bags.test free-gift.test
""".split()

# Hosts whose urls are labelled 0 (allow): ordinary sites.
ALLOWED_HOSTS = """
city-library.test daily-news.test open-science.test school-math.test garden-notes.test weather-report.test
river-museum.test history-lessons.test cooking-home.test travel-diary.test health-guide.test music-review.test
bird-watch.test local-paper.test language-course.test code-manual.test astronomy-club.test law-review.test
university.test encyclopedia.test theatre.test hospital.test biology.test geography.test
mother.test reading.test nation.test mention.test shorter.test winter.test
thunder.test heather.test thinner.test station.test weather.test another.test
northern.test thistle.test easter.test reader.test ocean.test meadow.test
""".split()
PREFIXES = ["", "www.", "blog.", "m."]
PATHS = ["/en/12", "/de/345/", "/fr/67.html", "/es/890", "/"]

# Paths labelled 1 and 0 on ordinary hosts, so that a path alone can tell.
BLOCKED_PATHS = """
/casino/free-bets /online-casino/bonus /casino/slots /slots/jackpot /poker/win-money /play/poker-online /betting/odds /sports-betting/tips
/free-spins /bets/online /buy/cheap-pills /pills/order /pharmacy/cheap-meds /viagra /diet-pills/buy /adult/videos /xxx/video /adult-chat
/sex/dating /porn/free /ads/click /ads/banner /track/ads-click /spam/links /link-farm/seo /free-money/now /payday-loans/cheap /replica-watches
/win-prize/claim /free-gift/claim /live-casino /casino-games/roulette /casino/welcome-bonus
""".split()
ALLOWED_PATHS = """
/news/local /articles/history /science/biology /library/books /recipes/soup /travel/norway /about /contact /docs/manual /blog/garden-notes
/weather/today /music/reviews /courses/language /research/papers /museum/opening-hours /health/advice /sports/results /events/calendar
/free-software/download /online-courses/maths /play/theatre-review /video/lectures /order/status /links/further-reading /chat/support
/buy/tickets /cheap-meals/recipes /address/change /winter/walks /tips/cycling
""".split()
# Every listed path stands on some ordinary hosts; paths labelled 0 on more of them, as most urls are ordinary.
BLOCKED_PATH_HOSTS, ALLOWED_PATH_HOSTS = ALLOWED_HOSTS[::8], ALLOWED_HOSTS[::2]

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def match_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, written ``host/path``, and its verdict; both null when none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text, each led by ``mark`` so that host and path stay apart."""
    return F.concat(
        *[
            F.when(
                F.length(text) >= n,
                F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n)))),
            ).otherwise(F.array().cast("array<string>"))
            for n in GRAM_SIZES
        ]
    )


def with_grams(urls: DataFrame, host: str, path: str) -> DataFrame:
    return urls.withColumn("_grams", F.concat(_grams(F.col(host), "h:"), _grams(F.col(path), "p:")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table: every listed host under each prefix with one of the usual paths, and every listed path on ordinary hosts."""
    names = lambda names, label: spark.range(1).select(
        F.explode(F.split(F.lit(" ".join(names)), " ")).alias("name"), F.lit(float(label)).alias("label")
    )
    prefix = F.explode(F.array(*map(F.lit, PREFIXES)))
    paths = F.array(*map(F.lit, PATHS))
    by_host = (
        names(BLOCKED_HOSTS, 1).unionByName(names(ALLOWED_HOSTS, 0)).select("label", "name", prefix.alias("prefix"))
        .select("label", F.concat(F.lit("https://"), "prefix", "name", F.get(paths, F.pmod(F.hash("name", "prefix"), F.lit(len(PATHS))))).alias("url"))
    )
    on_hosts = lambda paths, hosts, label: names(paths, label).select(
        "label", F.explode(F.transform(F.array(*map(F.lit, hosts)), lambda host: F.concat(F.lit("https://"), host, "name"))).alias("url")
    )
    by_path = on_hosts(BLOCKED_PATHS, BLOCKED_PATH_HOSTS, 1).unionByName(on_hosts(ALLOWED_PATHS, ALLOWED_PATH_HOSTS, 0))
    # A fixed, small table: one partition spares every step of the fit dozens of near-empty tasks.
    return by_host.unionByName(by_path).coalesce(1)


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the model on rows of (url, label), label 1 meaning block."""
    host, path = url_parts(F.col("url"))
    rows = with_grams(labelled.select("label", host.alias("host"), path.alias("path")), "host", "path")
    stages = [
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="label", predictionCol="_says", probabilityCol="_odds", rawPredictionCol="_raw",
            regParam=0.01, maxIter=50, standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(rows)


def filter_urls(pages: DataFrame, labelled: DataFrame, rules=RULES, url_col: str = "url", block_at: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, score (probability that the url is to be blocked) and verdict."""
    host, path = url_parts(F.col(url_col))
    parsed = with_grams(pages.withColumns({"host": host, "path": path}), "host", "path")
    scored = fit_url_model(labelled).transform(parsed).withColumn("score", vector_to_array("_odds")[1])
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    model_says = F.when(F.col("score") >= block_at, "block").otherwise("allow")
    return scored.withColumns({"rule": rule, "verdict": F.coalesce(verdict, model_says)}).drop(
        "_grams", "_features", "_raw", "_odds", "_says"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict", "score")
