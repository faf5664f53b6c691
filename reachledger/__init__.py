"""Creator campaign measurement for YouTube and TikTok on Apache Spark."""

from reachledger.rules import DEFAULT_RULES, Rules
from reachledger.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]
