"""The package's expressions in DuckDB's SQL.

Each ``sql`` module states what the queries beside it compute in the plainest form, with no regard for scale. The tests
compare the two.
"""


def finite_or_null(value: str) -> str:
    """The value if it is finite, else null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def utc_date(time: str) -> str:
    """The UTC date of an instant."""
    return f"make_timestamp(epoch_us({time}))::DATE"


def bucket_start(time: str, seconds: int | str) -> str:
    """Start of the epoch-aligned span that holds an instant."""
    return f"to_timestamp(floor(epoch_us({time}) / 1e6 / {seconds}) * {seconds})"


def parse_json_document(text: str, kind: str = "OBJECT") -> str:
    """The text as JSON if it is a document of the given kind, else null."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = '{kind}' THEN try_cast({text} AS JSON) END"


def is_path_missing(path: str, json: str = "doc") -> str:
    """True when the document has nothing at the path, not even null."""
    return f"(json_type({json}, '${path}') IS NULL)"


def string(path: str, json: str = "doc") -> str:
    """The JSON string at a path."""
    return f"CASE WHEN json_type({json}, '${path}') = 'VARCHAR' THEN json_extract_string({json}, '${path}') END"


def _cast_if_matches(path: str, json: str, pattern: str, kind: str) -> str:
    text = f"trim(json_extract_string({json}, '${path}'), ' ')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {kind}) END"


def number(path: str, json: str = "doc") -> str:
    """The finite number at a path, bare or quoted."""
    return finite_or_null(_cast_if_matches(path, json, "[-+.0-9eE]+", "DOUBLE"))


def extract_integer(path: str, json: str = "doc") -> str:
    """The integer at a path, bare or quoted."""
    return _cast_if_matches(path, json, "[-+]?[0-9]+", "BIGINT")


def extract_timestamp(path: str) -> str:
    """The ISO 8601 date and time at a path."""
    text = f"json_extract_string(doc, '${path}')"
    return f"""CASE
        WHEN regexp_full_match({text}, '[-0-9]{{10}}[T ][:.0-9]{{5,}}')
            THEN timezone('UTC', try_cast({text} AS TIMESTAMP))
        WHEN regexp_full_match({text}, '[-0-9]{{10}}[T ][:.0-9]{{5,}}(Z|[-+][:0-9]+)')
            THEN try_cast({text} AS TIMESTAMPTZ) END"""


def deviation(value: str, over: str = "") -> str:
    """The sample standard deviation, exactly zero for equal values."""
    return f"""CASE WHEN min({value}) {over} < max({value}) {over} THEN stddev_samp({value}) {over}
        WHEN count({value}) {over} > 1 THEN 0 END"""


def _both_vary(first: str, second: str, over: str) -> str:
    return f"min({first}) {over} < max({first}) {over} AND min({second}) {over} < max({second}) {over}"


def beta(own: str, market: str, over: str = "") -> str:
    """Covariance over the market's variance, on the rows that have both returns."""
    over = f"FILTER ({own} + {market} IS NOT NULL) {over}"
    slope = f"covar_samp({own}, {market}) {over} / var_samp({market}) {over}"
    return f"CASE WHEN {_both_vary(own, market, over)} THEN {slope} END"


def correlation(first: str, second: str, over: str = "") -> str:
    """Pearson's correlation, on the rows that have both values."""
    over = f"FILTER ({first} + {second} IS NOT NULL) {over}"
    return f"CASE WHEN {_both_vary(first, second, over)} THEN corr({first}, {second}) {over} END"
