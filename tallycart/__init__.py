"""Sales, customer, marketing and checkout A/B test analytics for an online shop on Apache Spark."""

from tallycart.session import build_session
from tallycart.sources.shop import Shop, open_shop
from tallycart.sources.store import Store

__all__ = ["Shop", "Store", "build_session", "open_shop"]
