"""DuckDB equivalents of the shared column expressions, used in each package's reference SQL."""


def as_date(text: str) -> str:
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({text} AS DATE) END"


def as_int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,9}}') THEN try_cast({text} AS INT) END"


def as_double(text: str) -> str:
    format_check = rf"regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?')"
    return f"CASE WHEN {format_check} THEN try_cast({text} AS DOUBLE) END"


def decimal_sum(amount: str = "total_amount") -> str:
    """Return SQL for a decimal sum rounded to two places, or 0 if there are no amounts."""
    return f"coalesce(round(sum(CAST({amount} AS DECIMAL(28, 6))), 2), 0)"


def total(amount: str = "total_amount") -> str:
    return f"CAST({decimal_sum(amount)} AS DOUBLE)"


def date_key(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS BIGINT)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_day(timestamp: str) -> str:
    return f"CAST({to_utc(timestamp)} AS DATE)"


def normalize_text(text: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({text}, ' '), '{letters.upper()}', '{letters}')"
