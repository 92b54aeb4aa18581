"""DuckDB SQL stating what the jobs in ``jobs`` return.

Each constant is named for the job it describes and reads the raw tables
registered as views under their names (``repositories``, ``commits``,
``repository_landing``, ``commit_landing``, ``load_marks``). The tests run
them with DuckDB and compare the rows with the Spark jobs as bags.
"""

from __future__ import annotations

# Owner identity, the checks' reference day and the selected language, as in
# the jobs.
_ME = "me@example.com"
_AS_OF = "2025-03-03"

_MINE = f"coalesce(lower(trim(committer_email, ' ')) = '{_ME}', false)"

_COMMIT_COLS = (
    "sha, repository_id, author_name, author_email, author_date, committer_name, "
    "committer_email, committer_date, message, _fivetran_synced"
)
_REPO_COLS = (
    "id, name, full_name, description, fork, archived, homepage, language, default_branch, "
    "created_at, watchers_count, forks_count, owner_id, private, _fivetran_synced"
)


def _upsert(mirror: str, landing: str, key: str, cols: str) -> str:
    return f"""(
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {key} ORDER BY _fivetran_synced DESC, src DESC, ext DESC NULLS LAST) AS rk
    FROM (
      SELECT {cols}, 0 AS src, CAST(NULL AS BIGINT) AS ext FROM {mirror}
      UNION ALL
      SELECT {cols}, 1 AS src, extract_id AS ext FROM {landing}
    ) WHERE {key} IS NOT NULL
  ) WHERE rk = 1
  UNION ALL
  SELECT DISTINCT * FROM (
    SELECT {cols} FROM {mirror} WHERE {key} IS NULL
    UNION ALL
    SELECT {cols} FROM {landing} WHERE {key} IS NULL
  )
)"""


def _current(mirror: str, key: str, cols: str) -> str:
    return f"""(
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _fivetran_synced DESC) AS rk
    FROM {mirror} WHERE {key} IS NOT NULL
  ) WHERE rk = 1
  UNION ALL
  SELECT DISTINCT {cols} FROM {mirror} WHERE {key} IS NULL
)"""


SYNCED_COMMITS = _upsert("commits", "commit_landing", "sha", _COMMIT_COLS)
SYNCED_REPOSITORIES = _upsert("repositories", "repository_landing", "id", _REPO_COLS)


def _activity_ctes(repos: str = "repositories", commits: str = "commits") -> str:
    return f"""summary AS (
  SELECT repository_id, CAST(committer_date AS DATE) AS commit_date,
         CAST(count(*) AS BIGINT) AS commit_count,
         CAST(count_if({_MINE}) AS BIGINT) AS my_commit_count
  FROM {commits} GROUP BY 1, 2
),
activity AS (
  SELECT r.id AS repository_id, r.name AS repo_name, r.full_name AS repo_full_name,
         s.commit_date, s.commit_count, s.my_commit_count
  FROM summary s LEFT JOIN {repos} r ON s.repository_id = r.id
)"""


ACTIVITY = f"WITH {_activity_ctes()}\n"
SYNCED_ACTIVITY = (
    f"WITH sc AS {SYNCED_COMMITS}, sr AS {SYNCED_REPOSITORIES}, {_activity_ctes('sr', 'sc')}\n"
)
RUST_IDS = "(SELECT id FROM repositories WHERE language = 'Rust' AND id IS NOT NULL)"

_WEEKLY = """SELECT CAST(date_trunc('week', commit_date) AS DATE) AS week_start,
       CAST(sum(commit_count) AS BIGINT) AS commit_count,
       CAST(sum(my_commit_count) AS BIGINT) AS my_commit_count{share}
FROM {src} GROUP BY 1"""
_SHARE = ",\n       100.0 * sum(my_commit_count) / sum(commit_count) AS my_share_pct"
_WEEKLY_BY_REPO = """SELECT repository_id, repo_full_name,
       CAST(date_trunc('week', commit_date) AS DATE) AS week_start,
       CAST(sum(commit_count) AS BIGINT) AS commit_count,
       CAST(sum(my_commit_count) AS BIGINT) AS my_commit_count{share}
FROM activity GROUP BY 1, 2, 3"""

_TOTALS = """SELECT repository_id, repo_full_name,
       CAST(sum(commit_count) AS BIGINT) AS commit_count,
       CAST(sum(my_commit_count) AS BIGINT) AS my_commit_count,
       CAST(count(commit_date) AS BIGINT) AS active_days,
       min(commit_date) AS first_commit_date, max(commit_date) AS last_commit_date
FROM activity GROUP BY 1, 2"""

_CHECKS = """c AS (
  SELECT 'repository_id_not_null' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM {r} WHERE id IS NULL) AS failures
  UNION ALL SELECT 'repository_id_unique', 'error',
         (SELECT count(*) FROM (SELECT id FROM {r} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'commit_sha_not_null', 'error', (SELECT count(*) FROM {c} WHERE sha IS NULL)
  UNION ALL SELECT 'commit_sha_unique', 'error',
         (SELECT count(*) FROM (SELECT sha FROM {c} WHERE sha IS NOT NULL GROUP BY sha HAVING count(*) > 1))
  UNION ALL SELECT 'commit_repository_not_null', 'error',
         (SELECT count(*) FROM {c} WHERE repository_id IS NULL)
  UNION ALL SELECT 'commit_repository_exists', 'error',
         (SELECT count(*) FROM {c} WHERE repository_id IS NOT NULL
            AND repository_id NOT IN (SELECT id FROM {r} WHERE id IS NOT NULL))
  UNION ALL SELECT 'activity_repository_not_null', 'error',
         (SELECT count(*) FROM activity WHERE repository_id IS NULL)
  UNION ALL SELECT 'activity_repository_exists', 'warn',
         (SELECT count(*) FROM activity WHERE repository_id IS NOT NULL
            AND repository_id NOT IN (SELECT id FROM {r} WHERE id IS NOT NULL))
  UNION ALL SELECT 'activity_has_repository', 'error',
         (SELECT count(*) FROM activity WHERE repository_id IS NULL)
  UNION ALL SELECT 'activity_commit_date_valid', 'error',
         (SELECT count(*) FROM activity
            WHERE commit_date > DATE '{as_of}' OR commit_date < DATE '2005-04-01')
)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM c"""


def _fresh(tables: dict[str, str], names: tuple[str, ...] | None = None) -> str:
    marks = "SELECT * FROM load_marks"
    if names:
        marks += " WHERE table_name IN (" + ", ".join(f"'{n}'" for n in names) + ")"
    union = "\n  UNION ALL ".join(
        f"SELECT '{name}' AS table_name, _fivetran_synced AS m FROM {src}"
        for name, src in tables.items()
    )
    return f"""marks AS ({marks}),
tm AS (
  {union}
)
SELECT k.table_name, k.previous_mark,
       (SELECT max(m) FROM tm WHERE tm.table_name = k.table_name) AS latest_mark,
       CAST((SELECT count(*) FROM tm WHERE tm.table_name = k.table_name AND m IS NOT NULL
              AND (k.previous_mark IS NULL OR m > k.previous_mark)) AS BIGINT) AS new_rows,
       coalesce((SELECT max(m) FROM tm WHERE tm.table_name = k.table_name) IS DISTINCT FROM k.previous_mark
                AND (SELECT max(m) FROM tm WHERE tm.table_name = k.table_name) IS NOT NULL, false)
         AS is_fresh
FROM marks k"""


def _landing_report(name: str, mirror: str, landing: str, key: str, cols: str) -> str:
    return f"""SELECT '{name}' AS table_name,
  CAST((SELECT count(*) FROM {landing}) AS BIGINT) AS landed_rows,
  CAST((SELECT count(*) FROM {landing} WHERE {key} IS NULL) AS BIGINT) AS null_key_rows,
  CAST((SELECT count(*) FROM {landing}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {landing})) AS BIGINT)
    AS repeated_rows,
  CAST((SELECT count(*) FROM {landing} l JOIN (SELECT {key}, max(_fivetran_synced) mm FROM {mirror}
         WHERE {key} IS NOT NULL GROUP BY 1) mk ON l.{key} = mk.{key} WHERE l._fivetran_synced < mk.mm) AS BIGINT)
    AS stale_rows,
  CAST((SELECT count(DISTINCT {key}) FROM {landing} WHERE {key} IS NOT NULL
         AND {key} NOT IN (SELECT {key} FROM {mirror} WHERE {key} IS NOT NULL)) AS BIGINT) AS new_keys,
  CAST((SELECT count(*) FROM (SELECT {key}, max(_fivetran_synced) lm FROM {landing} WHERE {key} IS NOT NULL GROUP BY 1) lk
         LEFT JOIN (SELECT {key}, max(_fivetran_synced) mm FROM {mirror} WHERE {key} IS NOT NULL GROUP BY 1) mk
         ON lk.{key} = mk.{key} WHERE mk.mm IS NULL OR lk.lm >= mk.mm) AS BIGINT) AS applied_keys"""


def _extract_report(name: str, landing: str, key: str, cols: str, repo_null: str) -> str:
    return f"""SELECT '{name}' AS table_name, extract_id,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN {key} IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_key_rows,
  CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
  CAST({repo_null} AS BIGINT) AS null_repository_rows,
  min(_fivetran_synced) AS min_marker, max(_fivetran_synced) AS max_marker
FROM (SELECT {cols}, extract_id, count(*) AS n FROM {landing} GROUP BY ALL) GROUP BY extract_id"""


SOURCE_REPOSITORY = f"SELECT {_REPO_COLS} FROM repositories"
SOURCE_COMMIT = f"SELECT {_COMMIT_COLS} FROM commits"
STG_REPOSITORY = """SELECT id AS repository_id, name AS repo_name, full_name AS repo_full_name,
  description AS repo_description, fork AS is_fork, archived AS is_archived, homepage AS homepage_url,
  language AS primary_language, default_branch, created_at, watchers_count, forks_count,
  owner_id AS owner_user_id, private AS is_private, _fivetran_synced FROM repositories"""
STG_COMMIT = """SELECT sha AS commit_sha, repository_id, author_name, author_email, author_date AS authored_at,
  committer_name, committer_email, committer_date AS committed_at, message AS commit_message,
  _fivetran_synced FROM commits"""
COMMIT_BASE = f"""SELECT sha AS commit_sha, repository_id, committer_name, committer_date AS committed_at,
  coalesce(message, '(no message)') AS commit_message, {_MINE} AS is_mine FROM commits"""
DIM_REPOSITORY = """SELECT id AS repository_id, name AS repo_name, full_name AS repo_full_name, created_at,
  language AS primary_language, default_branch, fork AS is_fork, archived AS is_archived,
  private AS is_private FROM repositories"""
FCT_REPO_DAILY_MESSAGE = """SELECT sha AS commit_sha, repository_id, committer_date AS committed_at,
  committer_name, coalesce(message, '(no message)') AS commit_message FROM commits"""
REPO_ITEMS = f"""SELECT r.id AS repository_id, r.name AS repo_name, r.full_name AS repo_full_name, r.created_at,
  c.sha AS commit_sha, c.author_date AS authored_at, c.committer_date AS committed_at,
  c.message AS commit_message, {_MINE.replace('committer_email', 'c.committer_email')} AS is_mine
FROM repositories r JOIN commits c ON r.id = c.repository_id"""
MY_REPO_ITEMS = f"SELECT * FROM ({REPO_ITEMS}) WHERE is_mine"
REPO_ITEMS_NEWEST_FIRST = (
    f"SELECT * FROM ({REPO_ITEMS}) "
    "ORDER BY created_at DESC NULLS LAST, repository_id ASC NULLS LAST, commit_sha ASC NULLS LAST"
)
REPO_DAILY_COMMIT_SUMMARY = ACTIVITY + "SELECT * FROM summary"
FCT_REPO_DAILY_ACTIVITY = ACTIVITY + "SELECT * FROM activity"
CURRENT_REPOSITORIES = f"SELECT * FROM {_current('repositories', 'id', _REPO_COLS)}"
CURRENT_COMMITS = f"SELECT * FROM {_current('commits', 'sha', _COMMIT_COLS)}"
DIM_REPOSITORY_CURRENT = DIM_REPOSITORY.replace(
    "FROM repositories", f"FROM {_current('repositories', 'id', _REPO_COLS)}"
)
IS_MINE = f"SELECT sha, committer_email, {_MINE} AS is_mine FROM commits"
FN_TRIM = "SELECT sha, committer_email, trim(committer_email, ' ') AS trimmed_email FROM commits"
FN_ILIKE = "SELECT sha, committer_email, lower(committer_email) LIKE '%@example.___' AS matches FROM commits"
FN_COALESCE = "SELECT sha, message, coalesce(message, '(no message)') AS message_or_default FROM commits"
FN_TIMESTAMP_NTZ = "SELECT sha, committer_date AS committed_at FROM commits"
FN_TO_DATE = "SELECT sha, committer_date, CAST(committer_date AS DATE) AS commit_date FROM commits"
FN_PREDICATES = ACTIVITY + f"""SELECT repository_id, commit_date,
  commit_date < DATE '2005-04-01' AS before_floor, commit_date > DATE '{_AS_OF}' AS after_as_of,
  (commit_date < DATE '2005-04-01') OR (commit_date > DATE '{_AS_OF}') AS out_of_range,
  repository_id IS NULL AS id_missing FROM activity"""
SELECT_REPOSITORIES = ACTIVITY + f"SELECT * FROM activity WHERE repository_id IN {RUST_IDS}"
WEEKLY_COMMIT_COMPARISON = ACTIVITY + _WEEKLY.format(share="", src="activity")
WEEKLY_COMMIT_COMPARISON_BY_REPO = ACTIVITY + _WEEKLY_BY_REPO.format(share="")
WEEKLY_COMMIT_SHARE = ACTIVITY + _WEEKLY.format(share=_SHARE, src="activity")
WEEKLY_COMMIT_SHARE_BY_REPO = ACTIVITY + _WEEKLY_BY_REPO.format(share=_SHARE)
WEEKLY_SHARE_SELECTED_REPOSITORIES = ACTIVITY + _WEEKLY.format(
    share=_SHARE, src=f"(SELECT * FROM activity WHERE repository_id IN {RUST_IDS})"
)
REPOSITORY_COMMIT_TOTALS = ACTIVITY + _TOTALS
MY_REPOSITORIES = ACTIVITY + f""", t AS ({_TOTALS})
SELECT repository_id, repo_full_name, commit_count, my_commit_count,
       100.0 * my_commit_count / commit_count AS my_share_pct FROM t WHERE my_commit_count > 0"""
DAILY_COMMIT_TOTALS = ACTIVITY + """SELECT commit_date, CAST(sum(commit_count) AS BIGINT) AS commit_count,
  CAST(sum(my_commit_count) AS BIGINT) AS my_commit_count,
  CAST(count(DISTINCT repository_id) AS BIGINT) AS repositories FROM activity GROUP BY 1"""
ORPHAN_COMMIT_REPOSITORIES = """SELECT repository_id, CAST(count(*) AS BIGINT) AS commit_count,
  min(committer_date) AS first_committed_at, max(committer_date) AS last_committed_at
FROM commits WHERE repository_id IS NOT NULL
  AND repository_id NOT IN (SELECT id FROM repositories WHERE id IS NOT NULL) GROUP BY 1"""
WEEKLY_SHARE_BY_OWNER = f"""WITH {_activity_ctes()},
oa AS (SELECT r.id AS repository_id, r.owner_id AS owner_user_id, s.commit_date, s.commit_count,
              s.my_commit_count
       FROM summary s LEFT JOIN repositories r ON s.repository_id = r.id)
SELECT owner_user_id, CAST(date_trunc('week', commit_date) AS DATE) AS week_start,
       CAST(count(DISTINCT repository_id) AS BIGINT) AS repositories,
       CAST(sum(commit_count) AS BIGINT) AS commit_count,
       CAST(sum(my_commit_count) AS BIGINT) AS my_commit_count,
       100.0 * sum(my_commit_count) / sum(commit_count) AS my_share_pct
FROM oa GROUP BY 1, 2"""
MY_EMAIL_SPELLINGS = f"""SELECT committer_email, {_MINE} AS is_mine,
  CAST(count(*) AS BIGINT) AS commit_count,
  min(committer_date) AS first_committed_at, max(committer_date) AS last_committed_at
FROM commits
WHERE lower(regexp_replace(committer_email, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) = '{_ME}'
GROUP BY committer_email"""
CHECK_REPOSITORY_ID_NOT_NULL = f"SELECT {_REPO_COLS} FROM repositories WHERE id IS NULL"
CHECK_REPOSITORY_ID_UNIQUE = """SELECT id, CAST(count(*) AS BIGINT) AS n_records FROM repositories
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
CHECK_COMMIT_SHA_NOT_NULL = f"SELECT {_COMMIT_COLS} FROM commits WHERE sha IS NULL"
CHECK_COMMIT_SHA_UNIQUE = """SELECT sha, CAST(count(*) AS BIGINT) AS n_records FROM commits
WHERE sha IS NOT NULL GROUP BY sha HAVING count(*) > 1"""
CHECK_COMMIT_REPOSITORY_NOT_NULL = f"SELECT {_COMMIT_COLS} FROM commits WHERE repository_id IS NULL"
CHECK_COMMIT_REPOSITORY_EXISTS = f"""SELECT {_COMMIT_COLS} FROM commits WHERE repository_id IS NOT NULL
  AND repository_id NOT IN (SELECT id FROM repositories WHERE id IS NOT NULL)"""
CHECK_ACTIVITY_REPOSITORY_NOT_NULL = ACTIVITY + "SELECT * FROM activity WHERE repository_id IS NULL"
CHECK_ACTIVITY_REPOSITORY_EXISTS = ACTIVITY + """SELECT * FROM activity WHERE repository_id IS NOT NULL
  AND repository_id NOT IN (SELECT id FROM repositories WHERE id IS NOT NULL)"""
CHECK_ACTIVITY_HAS_REPOSITORY = CHECK_ACTIVITY_REPOSITORY_NOT_NULL
CHECK_COMMIT_DATE_VALID = ACTIVITY + f"""SELECT * FROM activity
WHERE commit_date > DATE '{_AS_OF}' OR commit_date < DATE '2005-04-01'"""
RUN_CHECKS = ACTIVITY + ", " + _CHECKS.format(r="repositories", c="commits", as_of=_AS_OF)
CHECK_FRESH_LOAD = "WITH " + _fresh(
    {t: t for t in ("repositories", "commits", "repository_landing", "commit_landing")}
)
UPSERT_COMMIT_BATCH = f"SELECT * FROM {SYNCED_COMMITS}"
UPSERT_REPOSITORY_BATCH = f"SELECT * FROM {SYNCED_REPOSITORIES}"
ACTIVITY_AFTER_SYNC = SYNCED_ACTIVITY + "SELECT * FROM activity"
WEEKLY_SHARE_AFTER_SYNC = SYNCED_ACTIVITY + _WEEKLY.format(share=_SHARE, src="activity")
FRESHNESS_AFTER_SYNC = (
    f"WITH sc AS {SYNCED_COMMITS}, sr AS {SYNCED_REPOSITORIES}, "
    + _fresh({"repositories": "sr", "commits": "sc"}, ("repositories", "commits"))
)
CHECKS_AFTER_SYNC = SYNCED_ACTIVITY + ", " + _CHECKS.format(r="sr", c="sc", as_of=_AS_OF)
LATE_COMMIT_RECOUNT = f"""WITH sc AS {SYNCED_COMMITS},
o AS (SELECT repository_id, CAST(committer_date AS DATE) AS commit_date, count(*) AS cc,
        count_if({_MINE}) AS mc FROM commits GROUP BY 1, 2),
n AS (SELECT repository_id, CAST(committer_date AS DATE) AS commit_date, count(*) AS cc,
        count_if({_MINE}) AS mc FROM sc GROUP BY 1, 2),
u AS (SELECT repository_id, commit_date, cc AS occ, 0 AS ncc, mc AS omc, 0 AS nmc FROM o
      UNION ALL SELECT repository_id, commit_date, 0, cc, 0, mc FROM n)
SELECT repository_id, commit_date, CAST(sum(occ) AS BIGINT) AS old_commit_count,
  CAST(sum(ncc) AS BIGINT) AS new_commit_count, CAST(sum(omc) AS BIGINT) AS old_my_commit_count,
  CAST(sum(nmc) AS BIGINT) AS new_my_commit_count
FROM u GROUP BY 1, 2 HAVING sum(occ) <> sum(ncc) OR sum(omc) <> sum(nmc)"""
QUARANTINE_COMMIT_LANDING = f"""SELECT {_COMMIT_COLS}, extract_id,
  CASE WHEN sha IS NULL THEN 'null_sha' WHEN repository_id IS NULL THEN 'null_repository_id'
       ELSE 'unknown_repository' END AS reason
FROM commit_landing
WHERE sha IS NULL OR repository_id IS NULL OR repository_id NOT IN (
  SELECT id FROM repositories WHERE id IS NOT NULL
  UNION SELECT id FROM repository_landing WHERE id IS NOT NULL)"""
QUARANTINE_REPOSITORY_LANDING = """SELECT id, name, full_name, description, fork, archived, private, homepage,
  language, default_branch, created_at, watchers_count, forks_count, owner_id, _fivetran_synced,
  extract_id, 'null_id' AS reason FROM repository_landing WHERE id IS NULL"""
LANDING_LOAD_REPORT = (
    _landing_report("repositories", "repositories", "repository_landing", "id", _REPO_COLS)
    + "\nUNION ALL\n"
    + _landing_report("commits", "commits", "commit_landing", "sha", _COMMIT_COLS)
)
EXTRACT_QUALITY_REPORT = (
    _extract_report("repository_landing", "repository_landing", "id", _REPO_COLS, "0")
    + "\nUNION ALL\n"
    + _extract_report(
        "commit_landing", "commit_landing", "sha", _COMMIT_COLS,
        "sum(CASE WHEN repository_id IS NULL THEN n ELSE 0 END)",
    )
)
MATERIALIZE_MARTS = ACTIVITY + """SELECT 'dim_repository' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM repositories
UNION ALL SELECT 'fct_repo_daily_activity', CAST(count(*) AS BIGINT) FROM activity
UNION ALL SELECT 'fct_repo_daily_message', CAST(count(*) AS BIGINT) FROM commits"""
REFRESH_MARTS = RUN_CHECKS
PUBLISH_MODEL_VIEWS = ACTIVITY + f"""SELECT 'stg_repository' AS view_name, CAST(count(*) AS BIGINT) AS row_count
FROM repositories
UNION ALL SELECT 'stg_commit', CAST(count(*) AS BIGINT) FROM commits
UNION ALL SELECT 'commit_base', CAST(count(*) AS BIGINT) FROM commits
UNION ALL SELECT 'repo_items', CAST(count(*) AS BIGINT) FROM ({REPO_ITEMS})
UNION ALL SELECT 'my_repo_items', CAST(count(*) AS BIGINT) FROM ({MY_REPO_ITEMS})
UNION ALL SELECT 'repo_daily_commit_summary', CAST(count(*) AS BIGINT) FROM summary"""
REPLICATE_TABLES = """SELECT 'repositories' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM repositories
UNION ALL SELECT 'commits', CAST(count(*) AS BIGINT) FROM commits
UNION ALL SELECT 'repository_landing', CAST(count(*) AS BIGINT) FROM repository_landing
UNION ALL SELECT 'commit_landing', CAST(count(*) AS BIGINT) FROM commit_landing
UNION ALL SELECT 'load_marks', CAST(count(*) AS BIGINT) FROM load_marks"""
SYNC_COMMITS_AVAILABLE_NOW = UPSERT_COMMIT_BATCH
SYNC_REPOSITORIES_AVAILABLE_NOW = UPSERT_REPOSITORY_BATCH
SYNC_RESUME_AFTER_STOP = UPSERT_COMMIT_BATCH
SYNC_BACKFILL_LOST_CHECKPOINT = UPSERT_COMMIT_BATCH
DAILY_REFRESH = CHECKS_AFTER_SYNC
STREAMING_REPO_DAILY_ACTIVITY = ACTIVITY_AFTER_SYNC
STREAMING_WEEKLY_COMMIT_SHARE = WEEKLY_SHARE_AFTER_SYNC
INCREMENTAL_ACTIVITY_REFRESH = ACTIVITY_AFTER_SYNC
_TODAY = "CAST(current_date AS DATE)"
PUBLISH_CHECKED_ACTIVITY = f"""WITH sr AS (SELECT * FROM {SYNCED_REPOSITORIES} WHERE id IS NOT NULL),
sc AS (SELECT * FROM {SYNCED_COMMITS} WHERE sha IS NOT NULL AND repository_id IN (SELECT id FROM sr)
  AND coalesce(CAST(committer_date AS DATE) BETWEEN DATE '2005-04-01' AND {_TODAY}, true)),
{_activity_ctes('sr', 'sc')} SELECT * FROM activity"""
_TEAM_ACTIVITY = ACTIVITY.replace(_MINE, "coalesce(lower(trim(committer_email, ' ')) LIKE '%@example.org', false)")
DASHBOARD_REFRESH = _TEAM_ACTIVITY + f"""SELECT 'all' AS level, CAST(NULL AS BIGINT) AS repository_id,
  CAST(NULL AS VARCHAR) AS repo_full_name, * FROM ({_WEEKLY.format(share=_SHARE, src="activity")})
UNION ALL SELECT 'repository', * FROM ({_WEEKLY_BY_REPO.format(share=_SHARE)})"""
COMMITTER_WEEKLY_SHARE = """WITH own AS (
  SELECT CAST(date_trunc('week', committer_date) AS DATE) AS week_start,
    lower(trim(committer_email, ' ')) AS committer, CAST(count(*) AS BIGINT) AS committer_commit_count
  FROM commits LEFT JOIN repositories r ON repository_id = r.id GROUP BY 1, 2)
SELECT *, CAST(sum(committer_commit_count) OVER w AS BIGINT) AS commit_count,
  100.0 * committer_commit_count / sum(committer_commit_count) OVER w AS share_pct
FROM own WINDOW w AS (PARTITION BY week_start)"""
FN_CURRENT_DATE = f"""SELECT sha, CAST(committer_date AS DATE) AS commit_date,
  CAST(committer_date AS DATE) > {_TODAY} AS after_today FROM commits"""
_ATTRIBUTES = "name, full_name, created_at, language, default_branch, fork, archived, private"
REPOSITORY_HISTORY = f"""WITH versions AS (
  SELECT * FROM (SELECT {_REPO_COLS}, -1 AS ext FROM repositories UNION ALL
    SELECT {_REPO_COLS}, extract_id FROM repository_landing)
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, _fivetran_synced ORDER BY ext DESC) = 1),
starts AS (
  SELECT * FROM versions WINDOW w AS (PARTITION BY id ORDER BY _fivetran_synced)
  QUALIFY row_number() OVER w = 1 OR lag(row({_ATTRIBUTES})) OVER w IS DISTINCT FROM row({_ATTRIBUTES}))
SELECT id AS repository_id, name AS repo_name, full_name AS repo_full_name, created_at, language AS primary_language,
  default_branch, fork AS is_fork, archived AS is_archived, private AS is_private, _fivetran_synced AS valid_from,
  lead(_fivetran_synced) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY id ORDER BY _fivetran_synced)"""


def _freshness_history(name: str, mirror: str, landing: str) -> str:
    def upto(sign: str) -> str:
        return f"""(SELECT max(m) FROM (SELECT max(_fivetran_synced) AS m FROM {mirror}
      UNION ALL SELECT _fivetran_synced FROM {landing} WHERE extract_id {sign} k))"""

    return f"""SELECT k AS extract_id, '{name}' AS table_name, p AS previous_mark, l AS latest_mark,
  (SELECT count(*) FROM {landing} WHERE extract_id = k AND (p IS NULL OR _fivetran_synced > p)) AS new_rows,
  l IS NOT NULL AND l IS DISTINCT FROM p AS is_fresh
FROM (SELECT k, {upto("<")} AS p, {upto("<=")} AS l FROM runs)"""


LOAD_FRESHNESS_HISTORY = f"""WITH runs AS (SELECT extract_id AS k FROM repository_landing UNION SELECT extract_id FROM commit_landing)
{_freshness_history("repositories", "repositories", "repository_landing")}
UNION ALL {_freshness_history("commits", "commits", "commit_landing")}"""


def by_job() -> dict[str, str]:
    """Every statement above, keyed by the job it describes."""
    return {
        name.lower(): sql
        for name, sql in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(sql, str)
        and name not in {"SYNCED_COMMITS", "SYNCED_REPOSITORIES", "ACTIVITY", "SYNCED_ACTIVITY",
                         "RUST_IDS"}
    }
