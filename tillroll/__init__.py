"""Order analytics for an online marketplace, on Spark."""

from tillroll.session import build_session
from tillroll.sources.shop import Shop, open_shop

__version__ = "0.1.0"

__all__ = ["Shop", "build_session", "open_shop"]
