"""Defaults shared by the operators.

Each value is a parameter of the operators that use it; these are the
defaults, chosen to reproduce the tracker's behaviour.
"""

from datetime import datetime

# Zone used for local days and hours when a caller does not pass one.
DEFAULT_TZ = "Asia/Kolkata"

# Reporting instant (UTC) of the bundled snapshot tables: 23:30 local time on
# 2024-03-31 in the default zone.  Jobs take ``as_of`` explicitly; this is
# only the value the table-bound query catalog uses.
REPORT_AS_OF = datetime(2024, 3, 31, 18, 0, 0)

# Activity classes, in the order used for argmax ties and prototypes.
CLASSES = ("Productive", "Neutral", "Waste")

# Lookbacks, in days, of the scheduled jobs.
FEATURE_LOOKBACK_DAYS = 60
REGIME_LOOKBACK_DAYS = 42
FORECAST_LOOKBACK_DAYS = 45
EMBEDDING_LOOKBACK_DAYS = 45
GRAPH_LOOKBACK_DAYS = 60
SEASONAL_LOOKBACK_DAYS = 90
QUALITY_LOOKBACK_DAYS = 30
RECENT_CONTEXT_HOURS = 3

# Fewest focus scores that the seasonal regression is fitted on.
SEASONAL_MIN_SCORES = 10

# Default candidate actions of the recommender.
DEFAULT_ACTIONS = ("start_deep_work", "short_break", "block_social_app")

# Type substrings (lower case) behind the three notions of "productive".
CLASS_PRODUCTIVE_TOKENS = ("deep work", "study", "algorithm", "leetcode", "neetcode")
CLASS_WASTE_TOKENS = ("waste",)
FLAG_PRODUCTIVE_TOKENS = ("deep work", "study", "algorithm")
FLAG_WASTE_TOKENS = ("waste",)
FOCUSED_WORK_TOKENS = ("deep work", "study", "algorithm")
DEEP_WORK_TOKENS = ("deep work",)

# Keyword fallback classifier: lists searched in the lower-cased event text.
FALLBACK_WASTE_WORDS = ("instagram", "netflix", "tiktok", "reddit", "spotify", "youtube - home", "reels")
FALLBACK_PRODUCTIVE_WORDS = ("leetcode", "system design", "deep work", "study", "course", "lecture", "tutorial")
FALLBACK_WASTE_CONFIDENCE = 0.55
FALLBACK_PRODUCTIVE_CONFIDENCE = 0.58
FALLBACK_NEUTRAL_CONFIDENCE = 0.45

# Window-title categorisation keyword lists of the desktop poller, in the
# order the poller checks them (first match wins, and the first listed word
# present is reported as the trigger).
EDITOR_WORDS = ("visual studio code", "pycharm", "cursor", "neovim", "vim", "jupyter",
                "intellij", "sublime text", "atom")
ALGORITHM_SITE_WORDS = ("leetcode", "neetcode")
STUDY_DOC_WORDS = (".pdf", "operating systems", "dbms")
LEARNING_WORDS = ("tutorial", "course", "lecture", "lesson", "review", "explained",
                  "documentation", "system design", "machine learning", "deep learning",
                  "data structures", "algorithms", "leetcode")
WASTE_WORDS = ("instagram", "netflix", "amazon prime", "prime video", "disney", "hotstar",
               "spotify", "twitch", "reddit", "facebook", "x.com", "twitter", "tiktok", "anime",
               "crunchyroll", "hulu", "movie", "movies", "game", "steam", "epic games")

# Shortest session the poller stores, in samples (one sample a minute).
MIN_SESSION_SAMPLES = 2

# Embeddings.
HASH_DIM = 64
PROTOTYPE_THRESHOLD = 0.45
KMEANS_K = 3
KMEANS_STEPS = 8
CLASSIFIER_VERSION = "phase2-v1"

# Ranking limits.
TOP_ACTIVITIES = 40
SCORED_EDGES = 5000
TOP_EDGES = 120
TOP_NODES = 40
LEVERAGE_ANCHORS = 8
LEVERAGE_TARGETS = 3
RECENT_LOGS = 500
REWARDED_LOGS = 1000
RECOMMENDATIONS = 2
SCHEDULE_BLOCKS = 8
RECENT_FOCUS_SCORES = 24
DEFAULT_RECENT_FOCUS = 6.0
HORIZON_HOURS = 24
