"""Brand-configurable benchmarks, rates and thresholds for the measurement framework."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from typing import Any

YOUTUBE = "YouTube"
TIKTOK = "TikTok"
PLATFORMS = (YOUTUBE, TIKTOK)

# Creator tiers by descending audience size, and funnel stages from top to bottom.
TIERS = ("Mega", "Macro", "Mid", "Micro", "Nano")
FUNNEL_STAGES = ("Awareness", "Engagement", "Consideration")

# Rate cards in US dollars: per 1,000 views on YouTube, per engagement on TikTok.
YOUTUBE_RATE_CARD = {
    "Mega": 18.0,
    "Macro": 14.0,
    "Mid": 10.0,
    "Micro": 7.0,
    "Nano": 4.0,
}
TIKTOK_RATE_CARD = {
    "Mega": 0.042,
    "Macro": 0.031,
    "Mid": 0.022,
    "Micro": 0.016,
    "Nano": 0.011,
}

# Content formats by funnel stage, and each platform's default stage for unmapped formats.
STAGE_FORMATS = {
    "Awareness": ("Routine", "Short", "Vlog/Other", "GRWM", "Skincare Routine"),
    "Engagement": ("Haul", "Duet/Stitch", "Trending Sound"),
    "Consideration": ("Tutorial", "Review", "Test/Rank", "Product Review"),
}
DEFAULT_STAGES = {YOUTUBE: "Awareness", TIKTOK: "Engagement"}

# Title keywords for each YouTube format. The first matching format takes precedence.
FORMAT_KEYWORDS = {
    "Routine": ("routine", "grwm", "get ready", "morning", "night"),
    "Review": ("review", "honest", "worth it", "first impression"),
    "Tutorial": ("tutorial", "how to", "technique"),
    "Haul": ("haul", "unboxing", "pr "),
    "Test/Rank": ("rank", "tier", "testing", "tried"),
}
UNCLASSIFIED_FORMAT = "Vlog/Other"


@dataclass(frozen=True)
class Benchmark:
    """Minimum engagement rate and reach ratio for a platform's videos to be rated good or average."""

    good_er: float
    average_er: float
    good_reach: float
    average_reach: float


@dataclass(frozen=True)
class Scoring:
    """Weights and thresholds for the creator performance score.

    By default reach is scored against the YouTube benchmark on every platform, which favours TikTok
    creators but keeps scores comparable with those already published. ``platform_reach`` scores each
    platform against its own benchmark instead.
    """

    er_weight: float = 40.0
    reach_weight: float = 30.0
    watch_weight: float = 20.0
    cost_weight: float = 10.0
    good_watch_time_index: float = 5.0
    cap: float = 1.5
    scale_from: float = 70.0
    optimize_from: float = 45.0
    platform_reach: bool = False


@dataclass(frozen=True)
class Rules:
    """Configuration for a measurement programme.

    ``documented_views`` switches the dashboard to the stricter definitions in the framework's
    documentation: a Mixed performance label, each creator's best format, a higher Optimize threshold on
    YouTube, traffic-light statuses on alerts, and unknown stages and tiers sorted first.
    """

    youtube: Benchmark = Benchmark(
        good_er=0.03, average_er=0.01, good_reach=0.15, average_reach=0.05
    )
    tiktok: Benchmark = Benchmark(
        good_er=0.06, average_er=0.04, good_reach=0.50, average_reach=0.30
    )
    scoring: Scoring = Scoring()
    youtube_rate_card: Mapping[str, float] = field(
        default_factory=YOUTUBE_RATE_CARD.copy
    )
    youtube_default_rate: float = 10.0
    tiktok_rate_card: Mapping[str, float] = field(default_factory=TIKTOK_RATE_CARD.copy)
    stage_formats: Mapping[str, Sequence[str]] = field(
        default_factory=STAGE_FORMATS.copy
    )
    format_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=FORMAT_KEYWORDS.copy
    )
    short_video_seconds: int = 60
    videos_per_channel: int = 15
    tags_per_video: int = 10
    mid_campaign_from: date = date(2025, 1, 15)
    late_campaign_from: date = date(2025, 3, 1)
    efficient_cpe: float = 0.03
    average_cpe: float = 0.05
    search_lift_goal: float = 1.15
    documented_views: bool = False
    documented_youtube_optimize_er: float = 0.018

    def with_overrides(self, overrides: Mapping[str, Any]) -> "Rules":
        """Return a copy with JSON-style overrides applied, such as ``{"tiktok": {"good_er": 0.08}}``.

        Benchmarks and scoring are merged field by field; rate cards and keyword mappings are replaced entirely.
        """
        return _apply_overrides(self, overrides)


def _apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = overrides.keys() - {setting.name for setting in fields(settings)}
    if unknown_keys:
        raise ValueError(
            f"Unknown {type(settings).__name__} settings: {', '.join(sorted(unknown_keys))}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current):
            changes[name] = _apply_overrides(current, value)
        elif isinstance(current, date):
            changes[name] = date.fromisoformat(str(value))
        else:
            changes[name] = value
    return replace(settings, **changes)


DEFAULT_RULES = Rules()
DOCUMENTED_RULES = Rules(documented_views=True)
