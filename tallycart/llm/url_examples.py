"""A small seed dataset of labelled URLs, for teams that have not labelled their own crawl yet.

Every topic uses the same synthetic URL templates on reserved example domains, so the topic is the
only signal that distinguishes the labels.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, format_string, lit, split

UNWANTED_TOPICS = """
    casino poker bet bets betting jackpot slots roulette lottery gambling win-prize free-spins
    adult porn xxx escort sexcam hookup pills viagra cheap-meds steroids replica payday-loan
    ads adserver advert track tracker click-pixel popunder affiliate-link
    spam link-farm bulk-mail buy-followers warez keygen crack torrent phishing verify-account
""".split()
WANTED_TOPICS = """
    news journal gazette herald times weather library archive museum gallery history heritage
    university college school academy research science physics biology chemistry mathematics
    health clinic hospital nutrition recipes kitchen garden nature wildlife travel maps transit
    government council court law policy statistics census economy finance careers charity
    docs manual tutorial reference wiki encyclopedia dictionary forum community questions answers
    software developer code engineering design music theatre cinema poetry books authors
    football tennis cycling running photography crafts family northern southern other about
""".split()
# Number of random names labelled as allowed, so that a URL is not blocked just for being unknown.
NUM_NEUTRAL_NAMES = 300

_URL_TEMPLATES = (
    "https://%s.example.com/",
    "https://www.%s.example.org/index.html",
    "http://m.the-%s.example.net/en/2041",
    "https://blog.%s-online.example.com/posts/768/",
    "http://%s24.test/page?id=359",
    "https://my%sworld.test/",
    "https://top%s365.example.org/fr/58",
    "https://shop.example.net/%s/list.php",
)


def generate_seed_urls(spark: SparkSession) -> DataFrame:
    """Generate ``url`` and ``blocked`` for every topic and neutral name in every URL template."""
    rng = random.Random(0)
    neutral_names = [
        "".join(rng.choices(string.ascii_lowercase, k=4))
        for _ in range(NUM_NEUTRAL_NAMES)
    ]
    topics = split(
        lit(" ".join([*UNWANTED_TOPICS, *WANTED_TOPICS, *neutral_names])), " "
    )
    urls = array(*(format_string(template, "topic") for template in _URL_TEMPLATES))
    return (
        spark.range(0, 1, 1, 1)
        .select(explode(topics).alias("topic"))
        .select(
            explode(urls).alias("url"),
            col("topic").isin(UNWANTED_TOPICS).alias("blocked"),
        )
    )
