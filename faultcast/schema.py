"""Column names, defaults and exceptions for defect prediction."""

# The static code metrics measured for every module, in column order.
METRICS = (
    "loc",
    "cyclomatic",
    "essential_cx",
    "design_cx",
    "token_count",
    "token_volume",
    "token_level",
    "difficulty",
    "info_content",
    "effort",
    "error_estimate",
    "time_estimate",
    "code_lines",
    "comment_lines",
    "blank_lines",
    "mixed_lines",
    "uniq_operators",
    "uniq_operands",
    "total_operators",
    "total_operands",
    "branch_count",
)

TARGET = "defects"

# Indexed by label.
CLASS_NAMES = ("clean", "defective")

SEED = 42


class DataError(ValueError):
    """Raised when the input is invalid for an operation, such as training on a single class."""


class StreamingUnsupportedError(DataError):
    """Raised when a step cannot run on a streaming DataFrame but can run per micro-batch."""
