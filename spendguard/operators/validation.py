"""Validating change requests against the budgets table as it stood before the batch.

Requests are text, one row each, ordered by ``request_id``. Each is checked by an ordered rule
list and gets the code of the first rule it breaks (null when it passes). Facts about the
table (does the id exist, who owns it, does the user own anything) come from joins, so a
batch of any size is validated in a few shuffles.

Conflicts inside a batch are settled with an aggregate per budget id and a join back, never
with a window over a key, so one very busy budget or user cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendguard.functions.parsing import is_blank, parse_amount, parse_budget_id, parse_day_first_date
from spendguard.operators.lookups import rows_with_keys

# Fixed message text for each rule code, as the budget service shows it to users.
MESSAGES = {
    "ID_EMPTY": "Budget ID cannot be empty.",
    "ID_NOT_INTEGER": "Budget ID must be an Integer!",
    "ID_EXISTS": "Budget already exists, please enter a new Budget",
    "ID_NOT_FOUND": "No budget found with this ID.",
    "USER_EMPTY": "User ID cannot be empty.",
    "USER_NOT_FOUND": "User ID provided doesn't exists!",
    "NOT_OWNER": "User ID not associated with given budget ID",
    "CATEGORY_EMPTY": "Budget category cannot be empty.",
    "AMOUNT_EMPTY": "Budget amount cannot be empty.",
    "AMOUNT_NOT_NUMERIC": "Amount not convertible to float",
    "AMOUNT_NOT_POSITIVE": "Amount must be greater than zero.",
    "START_EMPTY": "Start date cannot be empty.",
    "START_INVALID": "Date format must be DD-MM-YYYY.",
    "END_EMPTY": "End date cannot be empty.",
    "END_INVALID": "Date format must be DD-MM-YYYY.",
    "PERIOD_ORDER": "End date must be after the start date.",
    "SUPERSEDED": "A later change to this budget in the same batch replaces this one.",
    "DELETED_IN_BATCH": "The budget is deleted by another request in the same batch.",
    "CATEGORY_NOT_FOUND": "No budget of this user in this category.",
}
# On create, a bad amount of either kind shows the same message.
CREATE_MESSAGES = {
    **MESSAGES,
    "AMOUNT_NOT_NUMERIC": "Please enter a valid number for the amount.",
    "AMOUNT_NOT_POSITIVE": "Please enter a valid number for the amount.",
}

CREATE_RULES = [
    "ID_EMPTY",
    "USER_EMPTY",
    "CATEGORY_EMPTY",
    "AMOUNT_EMPTY",
    "ID_NOT_INTEGER",
    "ID_EXISTS",
    "AMOUNT_NOT_NUMERIC",
    "AMOUNT_NOT_POSITIVE",
    "START_EMPTY",
    "START_INVALID",
    "END_EMPTY",
    "END_INVALID",
    "PERIOD_ORDER",
]
EDIT_RULES = [
    "ID_EMPTY",
    "ID_NOT_INTEGER",
    "ID_NOT_FOUND",
    "USER_EMPTY",
    "USER_NOT_FOUND",
    "NOT_OWNER",
    "CATEGORY_EMPTY",
    "AMOUNT_EMPTY",
    "AMOUNT_NOT_NUMERIC",
    "AMOUNT_NOT_POSITIVE",
    "START_EMPTY",
    "END_EMPTY",
    "END_INVALID",
    "START_INVALID",
    "PERIOD_ORDER",
]
OVERWRITE_RULES = [r for r in EDIT_RULES if r not in ("USER_NOT_FOUND", "NOT_OWNER")]

OUTCOME_COLUMNS = ["request_id", "budget_id", "error_code", "message"]


def of_type(requests: DataFrame, request_type: str) -> DataFrame:
    return requests.where(F.col("request_type") == request_type)


def message_for(code, messages=MESSAGES) -> Column:
    """The fixed message of a rule code, as a map lookup inlined in the plan."""
    mapping = F.create_map(*[F.lit(x) for kv in messages.items() for x in kv])
    return F.element_at(mapping, code if isinstance(code, Column) else F.col(code))


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with their id, amount and dates as values; null where the text is no such value."""
    return requests.select(
        "*",
        parse_budget_id("budget_id").alias("_id"),
        parse_amount("amount").alias("_amount"),
        parse_day_first_date("start_date").alias("_start"),
        parse_day_first_date("end_date").alias("_end"),
    )


def _rule_checks() -> dict[str, Column]:
    """Each rule as a boolean Column that is true when the rule is broken."""
    return {
        "ID_EMPTY": is_blank("budget_id"),
        "ID_NOT_INTEGER": F.col("_id").isNull(),
        "ID_EXISTS": F.coalesce(F.col("_exists"), F.lit(False)),
        "ID_NOT_FOUND": ~F.coalesce(F.col("_exists"), F.lit(False)),
        "USER_EMPTY": is_blank("user_id"),
        "USER_NOT_FOUND": ~F.coalesce(F.col("_user_found"), F.lit(False)),
        "NOT_OWNER": ~F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)),
        "CATEGORY_EMPTY": is_blank("category"),
        "AMOUNT_EMPTY": is_blank("amount"),
        "AMOUNT_NOT_NUMERIC": F.col("_amount").isNull(),
        "AMOUNT_NOT_POSITIVE": F.col("_amount") <= 0,
        "START_EMPTY": is_blank("start_date"),
        "START_INVALID": F.col("_start").isNull(),
        "END_EMPTY": is_blank("end_date"),
        "END_INVALID": F.col("_end").isNull(),
        "PERIOD_ORDER": F.col("_end") <= F.col("_start"),
    }


def first_failure(rules) -> Column:
    """The code of the first broken rule, or null."""
    checks = _rule_checks()
    expr = None
    for rule in rules:
        cond = F.coalesce(checks[rule], F.lit(False))
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr


def _budget_facts(budgets: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Existence and owner of the budgets the requests name (only those rows of the table)."""
    facts = budgets.select(
        F.col("budget_id").alias("_id"), F.lit(True).alias("_exists"), F.col("user_id").alias("_owner")
    )
    return rows_with_keys(facts, parsed_requests, ["_id"])


def known_users(budgets: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests' users that own at least one budget."""
    owners = budgets.select(F.col("user_id").alias("_user"))
    named = requests.select(F.col("user_id").alias("_user"))
    return rows_with_keys(owners, named, ["_user"]).distinct().withColumn("_user_found", F.lit(True))


def _with_facts(requests: DataFrame, budgets: DataFrame, users: bool) -> DataFrame:
    parsed = parsed_requests(requests)
    out = parsed.join(_budget_facts(budgets, parsed), "_id", "left")
    if users:
        known = known_users(budgets, requests)
        out = out.join(known, out["user_id"] == known["_user"], "left").drop("_user")
    return out


def _resolve_conflicts(checked: DataFrame, keep: str, code_if_beaten: str, pre_rule: str | None = None) -> DataFrame:
    """Settles error-free requests that share a budget id.

    ``keep='min'`` lets the first request win (creates); ``'max'`` the last (edits). Losers get
    ``code_if_beaten``. For creates (``pre_rule='ID_EXISTS'``) a request beaten by an earlier
    winner takes that code even when it breaks a later rule, since the id check comes first.
    """
    agg = F.min if keep == "min" else F.max
    winners = (
        checked.where(F.col("error_code").isNull())
        .groupBy("_id")
        .agg(agg("request_id").alias("_winner"))
    )
    joined = checked.join(winners, "_id", "left")
    if keep == "min":
        beaten = F.col("request_id") > F.col("_winner")
        if pre_rule is not None:
            later = CREATE_RULES[CREATE_RULES.index(pre_rule) + 1 :]
            beaten = beaten & (F.col("error_code").isNull() | F.col("error_code").isin(later))
        else:
            beaten = beaten & F.col("error_code").isNull()
    else:
        beaten = F.col("error_code").isNull() & (F.col("request_id") < F.col("_winner"))
    return joined.withColumn(
        "error_code", F.when(F.coalesce(beaten, F.lit(False)), F.lit(code_if_beaten)).otherwise(F.col("error_code"))
    ).drop("_winner")


def checked_creates(creates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Create requests with parsed values and ``error_code`` (null when accepted)."""
    checked = _with_facts(creates, budgets, users=False).withColumn("error_code", first_failure(CREATE_RULES))
    return _resolve_conflicts(checked, "min", "ID_EXISTS", pre_rule="ID_EXISTS")


def checked_edits(edits: DataFrame, budgets: DataFrame, rules=EDIT_RULES) -> DataFrame:
    """Edit-like requests with parsed values, the current owner and ``error_code``."""
    checked = _with_facts(edits, budgets, users="USER_NOT_FOUND" in rules).withColumn(
        "error_code", first_failure(rules)
    )
    return _resolve_conflicts(checked, "max", "SUPERSEDED")


def _outcomes(checked: DataFrame, messages) -> DataFrame:
    return checked.select(
        "request_id",
        F.col("_id").alias("budget_id"),
        "error_code",
        message_for("error_code", messages).alias("message"),
    )


def validate_creates(creates: DataFrame, budgets: DataFrame) -> DataFrame:
    """One outcome per create request: parsed id, first failing rule and its message."""
    return _outcomes(checked_creates(creates, budgets), CREATE_MESSAGES)


def validate_edits(edits: DataFrame, budgets: DataFrame) -> DataFrame:
    """One outcome per edit request, including existence and ownership checks."""
    return _outcomes(checked_edits(edits, budgets), MESSAGES)


def budget_id_exists(creates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per create request: is its (parsed) id already a budget? Never null."""
    parsed = parsed_requests(creates)
    facts = parsed.join(_budget_facts(budgets, parsed), "_id", "left")
    return facts.select(
        "request_id", F.col("_id").alias("budget_id"), F.coalesce(F.col("_exists"), F.lit(False)).alias("taken")
    )


def user_exists(edits: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per edit request: does its user own at least one budget? Blank users never do."""
    known = known_users(budgets, edits)
    joined = edits.join(known, edits["user_id"] == known["_user"], "left")
    found = F.coalesce(F.col("_user_found"), F.lit(False)) & ~is_blank("user_id")
    return joined.select("request_id", "user_id", found.alias("user_found"))


def budget_ownership(edits: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per edit request: does the named budget belong to the named user? Never null."""
    parsed = parsed_requests(edits)
    facts = parsed.join(_budget_facts(budgets, parsed), "_id", "left")
    owned = F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False))
    return facts.select("request_id", F.col("_id").alias("budget_id"), "user_id", owned.alias("owned"))


def audit_constraints(budgets: DataFrame, expenses: DataFrame) -> DataFrame:
    """Rows the budget database's constraints refuse: duplicate keys, nulls, over-long text.

    One output row per (table, key, column, rule) broken, with the number of rows breaking it.
    Lengths count characters.
    """
    budget_rules = {
        "not_null": ["user_id", "category", "amount", "start_date", "end_date"],
        "length": {"user_id": 1000, "category": 100, "comments": 500, "alert_preference": 50},
    }
    expense_rules = {
        "not_null": ["ids", "user_id", "amount", "category_id", "category_name", "expense_date"],
        "length": {"ids": 1000, "user_id": 1000, "category_id": 100, "category_name": 100, "descriptions": 255},
    }

    def broken(df: DataFrame, table: str, key: str, rules) -> DataFrame:
        # One pass: each key's rows are counted in all, and per rule they break.
        counts = [(key, "PRIMARY_KEY", F.count(F.lit(1)), 2)]
        counts += [(c, "NOT_NULL", F.count_if(F.col(c).isNull()), 1) for c in rules["not_null"]]
        counts += [(c, "LENGTH", F.count_if(F.length(c) > n), 1) for c, n in rules["length"].items()]
        found = [
            F.when(n >= least, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), n.alias("violations")))
            for c, rule, n, least in counts
        ]
        return (
            df.groupBy(F.col(key).cast("string").alias("row_key"))
            .agg(F.array_compact(F.array(*found)).alias("found"))
            .select(F.lit(table).alias("table_name"), "row_key", F.inline("found"))
        )

    return broken(budgets, "budgets", "budget_id", budget_rules).unionByName(broken(expenses, "expenses", "ids", expense_rules))


# Reference SQL for the validation operators.

_ID = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_AMOUNT = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"
)
_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND right({c}, 4) <> '0000' "
    "THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END"
)


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


_REQ_PARSED = f"""
SELECT r.*, {_ID.format(c='r.budget_id')} AS _id, {_AMOUNT.format(c='r.amount')} AS _amount,
       {_DATE.format(c='r.start_date')} AS _start, {_DATE.format(c='r.end_date')} AS _end
FROM ({{source}}) r
"""


def requests_of_type_sql(kind: str) -> str:
    return f"SELECT * FROM budget_requests WHERE request_type = '{kind}'"


def parsed_requests_sql(source: str) -> str:
    """SQL parsing the id, amount and dates of the request rows that ``source`` selects."""
    return _REQ_PARSED.replace("{source}", source)


def created_checks_cte(source: str) -> str:
    """CTEs ending in ``v``: create requests with their final ``error_code``."""
    return f"""
p AS ({parsed_requests_sql(source)}),
c AS (
  SELECT p.*, CASE
    WHEN {_blank('budget_id')} THEN 'ID_EMPTY'
    WHEN {_blank('user_id')} THEN 'USER_EMPTY'
    WHEN {_blank('category')} THEN 'CATEGORY_EMPTY'
    WHEN {_blank('amount')} THEN 'AMOUNT_EMPTY'
    WHEN _id IS NULL THEN 'ID_NOT_INTEGER'
    WHEN _id IN (SELECT budget_id FROM budgets) THEN 'ID_EXISTS'
    WHEN _amount IS NULL THEN 'AMOUNT_NOT_NUMERIC'
    WHEN _amount <= 0 THEN 'AMOUNT_NOT_POSITIVE'
    WHEN {_blank('start_date')} THEN 'START_EMPTY'
    WHEN _start IS NULL THEN 'START_INVALID'
    WHEN {_blank('end_date')} THEN 'END_EMPTY'
    WHEN _end IS NULL THEN 'END_INVALID'
    WHEN _end <= _start THEN 'PERIOD_ORDER'
  END AS code0 FROM p
),
w AS (SELECT _id, MIN(request_id) AS winner FROM c WHERE code0 IS NULL GROUP BY _id),
v AS (
  SELECT c.*,
    CASE WHEN w.winner IS NOT NULL AND c.request_id > w.winner
              AND (c.code0 IS NULL OR c.code0 IN ('AMOUNT_NOT_NUMERIC','AMOUNT_NOT_POSITIVE','START_EMPTY',
                   'START_INVALID','END_EMPTY','END_INVALID','PERIOD_ORDER'))
         THEN 'ID_EXISTS' ELSE c.code0 END AS error_code
  FROM c LEFT JOIN w ON w._id = c._id
)
"""


def edit_checks_cte(source: str, ownership: bool = True) -> str:
    """CTEs ending in ``v``: edit-like requests with their final ``error_code``."""
    owner_rules = (
        """
    WHEN p.user_id NOT IN (SELECT user_id FROM budgets WHERE user_id IS NOT NULL) THEN 'USER_NOT_FOUND'
    WHEN b.user_id IS DISTINCT FROM p.user_id THEN 'NOT_OWNER'"""
        if ownership
        else ""
    )
    return f"""
p AS ({parsed_requests_sql(source)}),
c AS (
  SELECT p.*, CASE
    WHEN {_blank('p.budget_id')} THEN 'ID_EMPTY'
    WHEN _id IS NULL THEN 'ID_NOT_INTEGER'
    WHEN b.budget_id IS NULL THEN 'ID_NOT_FOUND'
    WHEN {_blank('p.user_id')} THEN 'USER_EMPTY'{owner_rules}
    WHEN {_blank('p.category')} THEN 'CATEGORY_EMPTY'
    WHEN {_blank('p.amount')} THEN 'AMOUNT_EMPTY'
    WHEN _amount IS NULL THEN 'AMOUNT_NOT_NUMERIC'
    WHEN _amount <= 0 THEN 'AMOUNT_NOT_POSITIVE'
    WHEN {_blank('p.start_date')} THEN 'START_EMPTY'
    WHEN {_blank('p.end_date')} THEN 'END_EMPTY'
    WHEN _end IS NULL THEN 'END_INVALID'
    WHEN _start IS NULL THEN 'START_INVALID'
    WHEN _end <= _start THEN 'PERIOD_ORDER'
  END AS code0
  FROM p LEFT JOIN budgets b ON b.budget_id = p._id
),
w AS (SELECT _id, MAX(request_id) AS winner FROM c WHERE code0 IS NULL GROUP BY _id),
v AS (
  SELECT c.*, CASE WHEN c.code0 IS NULL AND c.request_id < w.winner THEN 'SUPERSEDED' ELSE c.code0 END
    AS error_code
  FROM c LEFT JOIN w ON w._id = c._id
)
"""


BUDGET_ID_EXISTS_SQL = f"""
WITH p AS ({parsed_requests_sql(requests_of_type_sql('create'))})
SELECT request_id, _id AS budget_id, _id IS NOT NULL AND _id IN (SELECT budget_id FROM budgets) AS taken FROM p
"""

USER_EXISTS_SQL = """
SELECT request_id, user_id,
       COALESCE(user_id <> '' AND user_id IN (SELECT user_id FROM budgets WHERE user_id IS NOT NULL), false)
         AS user_found
FROM budget_requests WHERE request_type = 'edit'
"""

BUDGET_OWNERSHIP_SQL = f"""
WITH p AS ({parsed_requests_sql(requests_of_type_sql('edit'))})
SELECT p.request_id, p._id AS budget_id, p.user_id, COALESCE(b.user_id = p.user_id, false) AS owned
FROM p LEFT JOIN budgets b ON b.budget_id = p._id
"""

VALIDATE_CREATES_SQL = (
    "WITH "
    + created_checks_cte(requests_of_type_sql("create"))
    + "SELECT request_id, _id AS budget_id, error_code FROM v"
)

VALIDATE_EDITS_SQL = (
    "WITH " + edit_checks_cte(requests_of_type_sql("edit")) + "SELECT request_id, _id AS budget_id, error_code FROM v"
)

AUDIT_CONSTRAINTS_SQL = """
SELECT 'budgets' AS table_name, CAST(budget_id AS VARCHAR) AS row_key, 'budget_id' AS column_name,
       'PRIMARY_KEY' AS rule, COUNT(*) AS violations
FROM budgets GROUP BY budget_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'budgets', CAST(budget_id AS VARCHAR), col, rule, COUNT(*) FROM (
  SELECT budget_id, 'user_id' AS col, 'NOT_NULL' AS rule FROM budgets WHERE user_id IS NULL
  UNION ALL SELECT budget_id, 'category', 'NOT_NULL' FROM budgets WHERE category IS NULL
  UNION ALL SELECT budget_id, 'amount', 'NOT_NULL' FROM budgets WHERE amount IS NULL
  UNION ALL SELECT budget_id, 'start_date', 'NOT_NULL' FROM budgets WHERE start_date IS NULL
  UNION ALL SELECT budget_id, 'end_date', 'NOT_NULL' FROM budgets WHERE end_date IS NULL
  UNION ALL SELECT budget_id, 'user_id', 'LENGTH' FROM budgets WHERE length(user_id) > 1000
  UNION ALL SELECT budget_id, 'category', 'LENGTH' FROM budgets WHERE length(category) > 100
  UNION ALL SELECT budget_id, 'comments', 'LENGTH' FROM budgets WHERE length(comments) > 500
  UNION ALL SELECT budget_id, 'alert_preference', 'LENGTH' FROM budgets WHERE length(alert_preference) > 50
) GROUP BY ALL
UNION ALL
SELECT 'expenses', ids, 'ids', 'PRIMARY_KEY', COUNT(*) FROM expenses GROUP BY ids HAVING COUNT(*) >= 2
UNION ALL
SELECT 'expenses', ids, col, rule, COUNT(*) FROM (
  SELECT ids, 'ids' AS col, 'NOT_NULL' AS rule FROM expenses WHERE ids IS NULL
  UNION ALL SELECT ids, 'user_id', 'NOT_NULL' FROM expenses WHERE user_id IS NULL
  UNION ALL SELECT ids, 'amount', 'NOT_NULL' FROM expenses WHERE amount IS NULL
  UNION ALL SELECT ids, 'category_id', 'NOT_NULL' FROM expenses WHERE category_id IS NULL
  UNION ALL SELECT ids, 'category_name', 'NOT_NULL' FROM expenses WHERE category_name IS NULL
  UNION ALL SELECT ids, 'expense_date', 'NOT_NULL' FROM expenses WHERE expense_date IS NULL
  UNION ALL SELECT ids, 'ids', 'LENGTH' FROM expenses WHERE length(ids) > 1000
  UNION ALL SELECT ids, 'user_id', 'LENGTH' FROM expenses WHERE length(user_id) > 1000
  UNION ALL SELECT ids, 'category_id', 'LENGTH' FROM expenses WHERE length(category_id) > 100
  UNION ALL SELECT ids, 'category_name', 'LENGTH' FROM expenses WHERE length(category_name) > 100
  UNION ALL SELECT ids, 'descriptions', 'LENGTH' FROM expenses WHERE length(descriptions) > 255
) GROUP BY ALL
"""
