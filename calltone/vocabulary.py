"""Role, section and label names, and the default word lists for the rule-based steps."""

from dataclasses import dataclass

ANALYST, MANAGEMENT, OPERATOR, OTHER = ROLES = (
    "analyst",
    "management",
    "operator",
    "other",
)
PREPARED, QA = SECTIONS = ("Prepared Remarks", "Q&A")
NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("negative", "neutral", "positive")

UNKNOWN_SPEAKER = "Unknown"

# Speaker lines that do not identify a specific person.
PLACEHOLDER_SPEAKERS = (UNKNOWN_SPEAKER, "Unidentified Analyst")

# A speaker name containing any of these words is treated as a placeholder.
UNKNOWN_SPEAKER_KEYWORDS = ("unknown", "unidentified")

# Payload keys that may contain the list of turns, in order of precedence.
CONTAINER_KEYS = ("segments", "blocks", "content", "dialogue")

# Phrases that start a legal disclaimer, which extends to the end of the line.
BOILERPLATE_OPENERS = (
    "forward-looking statements",
    "forward looking statements",
    "safe harbor",
)

# Phrases that mark a passage as part of the question-and-answer session.
QUESTION_CUES = (
    "question",
    "can you talk about",
    "can you discuss",
    "could you elaborate",
    "what is the outlook",
    "thank you for taking",
)

# Articles and possessives, after which a participle serves as a noun or an adjective.
DETERMINERS = ("a", "an", "the", "my", "our", "your", "his", "its", "their", "every")

# Lemmas that express uncertainty.
HEDGE_WORDS = (
    "possibly",
    "probably",
    "roughly",
    "approximately",
    "maybe",
    "likely",
    "potentially",
    "uncertain",
    "unclear",
    "depend",
)


@dataclass(frozen=True)
class RoleKeywords:
    """Lower-case keywords used to infer a role from a speaker line."""

    operator: tuple[str, ...]
    management: tuple[str, ...]
    analyst: tuple[str, ...]


# Keywords for the first labelling pass (``speaker_role``), which uses only the speaker line.
SPEAKER_KEYWORDS = RoleKeywords(
    operator=("operator", "moderator", "coordinator"),
    management=(
        "ceo",
        "cfo",
        "chief",
        "president",
        "coo",
        "cto",
        "chairman",
        "chair",
        "vp",
        "vice president",
        "svp",
        "evp",
    ),
    analyst=(
        "analyst",
        "research",
        "securities",
        "capital",
        "bank",
        "goldman",
        "morgan",
        "barclays",
        "jp morgan",
        "citi",
        "ubs",
    ),
)

# Keywords for the second labelling pass (``speaker_role_v2``): hosts, job titles and brokerage firms.
RELABEL_KEYWORDS = RoleKeywords(
    operator=("operator", "moderator", "coordinator", "conference call"),
    management=(
        "ceo",
        "cfo",
        "coo",
        "cto",
        "chief",
        "president",
        "chair",
        "vp",
        "head of",
        "general manager",
        "gm",
    ),
    analyst=(
        "goldman",
        "morgan",
        "j.p.",
        "barclays",
        "citi",
        "ubs",
        "wells fargo",
        "bofa",
        "bank of america",
        "deutsche",
        "credit suisse",
        "jefferies",
        "raymond james",
        "piper sandler",
        "canaccord",
        "rbc",
        "td",
        "scotiabank",
        "bmo",
        "jpm",
        "hsbc",
        "societe generale",
        "sg",
        "evercore",
        "baird",
        "stifel",
        "keybanc",
        "cowen",
        "guggenheim",
    ),
)
