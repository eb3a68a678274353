"""DuckDB reference queries for the warehouse jobs, run against the warehouse tables and `file_lines`."""

from tallyhouse.functions.sql import parse_comma_decimal, parse_id, parse_unsigned_int


def _build_labels_sql(table: str, key: str, label: str, condition: str = "true") -> str:
    return f"(SELECT {key}, max({label}) AS {label} FROM {table} WHERE {label} <> '' AND {condition} GROUP BY {key})"


def _build_ranking_sql(from_clause: str, label: str, aggregate: str, name: str) -> str:
    totals = (
        f"SELECT {label}, {aggregate} AS {name} FROM {from_clause} GROUP BY {label}"
    )
    return f"SELECT *, rank() OVER (ORDER BY {name} DESC) AS place FROM ({totals}) WHERE {name} <> 0"


def _build_export_fields_sql(export_name: str, table: str = "file_lines") -> str:
    lines = f"{table} WHERE folder = 'warehouse' AND contains(file_name, '{export_name}') AND line_no <> 1"
    return f"(SELECT file_name, line_no, string_split(line, ',') AS f FROM {lines})"


def _build_all_match_sql(fields: str, pattern: str) -> str:
    return (
        f"list_bool_and([regexp_full_match(field, '{pattern}') FOR field IN {fields}])"
    )


def _build_decimal_pair_sql(position: int, scale: int = 2) -> str:
    return parse_comma_decimal(f"f[{position}] || ',' || f[{position + 1}]", scale)


_BILLING = f"(SELECT *, {parse_comma_decimal('total_brut')} AS amount FROM facturation)"
_ASSETS = f"(SELECT *, {parse_comma_decimal('cout_total')} AS amount FROM actifs)"
_OPTIONAL_ID_PATTERN = "[0-9]{0,18}"
_SUM = "sum(amount)::DECIMAL(28,2)"
_IS_ACTIVE = "est_actif = 'Y'"
_COUNTRIES = _build_labels_sql(
    "utilisateurs_dynamique", "id_utilisateur", "pays_utilisateur", _IS_ACTIVE
)
_JOIN_COUNTRY = f"JOIN {_COUNTRIES} USING (id_utilisateur)"
_JOIN_SERVICE = f"JOIN {_build_labels_sql('services', 'id_service', 'nom_service')} USING (id_service)"
_JOIN_ZONE = f"JOIN {_build_labels_sql('localisation', 'id_localisation', 'nom_az')} USING (id_localisation)"
_JOIN_MONTH_NAME = (
    f"JOIN {_build_labels_sql('calendrier', 'id_date', 'mois')} USING (id_date)"
)
_JOIN_DAY = """JOIN (
    SELECT id_date, date_complete::DATE AS day, date_trunc('month', date_complete)::DATE AS month FROM calendrier
) USING (id_date)"""

REVENUE_BY_SERVICE = _build_ranking_sql(
    f"{_BILLING} {_JOIN_SERVICE}", "nom_service", _SUM, "chiffre_affaire_total"
)
REVENUE_BY_COUNTRY = _build_ranking_sql(
    f"{_BILLING} {_JOIN_COUNTRY}", "pays_utilisateur", _SUM, "chiffre_affaire_total"
)
BILLING_ROWS_BY_SERVICE = _build_ranking_sql(
    f"facturation {_JOIN_SERVICE}", "nom_service", "count(*)", "n_rows"
)
COST_BY_ZONE = _build_ranking_sql(
    f"{_ASSETS} {_JOIN_ZONE}", "nom_az", _SUM, "cout_operationnel_total"
)
COST_BY_MONTH = _build_ranking_sql(
    f"{_ASSETS} {_JOIN_MONTH_NAME}", "mois", _SUM, "cout_total_mensuel"
)
DISTINCT_USERS_BY_SERVICE = _build_ranking_sql(
    f"facturation {_JOIN_SERVICE}",
    "nom_service",
    "count(DISTINCT id_utilisateur)",
    "nombre_utilisateurs",
)

RUN_ALL_MARTS = f"""
SELECT report, label, total::DECIMAL(28,2) AS total, place FROM (
    SELECT 'revenue_by_service', * FROM ({REVENUE_BY_SERVICE})
    UNION ALL SELECT 'revenue_by_country', * FROM ({REVENUE_BY_COUNTRY})
    UNION ALL SELECT 'billing_rows_by_service', * FROM ({BILLING_ROWS_BY_SERVICE})
    UNION ALL SELECT 'cost_by_zone', * FROM ({COST_BY_ZONE})
    UNION ALL SELECT 'cost_by_month', * FROM ({COST_BY_MONTH})
) AS reports(report, label, total, place)"""

REFRESH_DAILY_REVENUE = f"""
SELECT id_date, id_service, count(*) AS n_rows, coalesce({_SUM}, 0) AS total_brut, max(date_export) AS last_export
FROM {_BILLING} GROUP BY id_date, id_service"""

MERGE_USER_VERSIONS = """
SELECT id_utilisateur, date_debut,
       lead(date_debut) OVER (PARTITION BY id_utilisateur ORDER BY date_debut) AS valid_until,
       pays_utilisateur, secteur_activite,
       CASE WHEN valid_until IS NULL AND est_actif = 'Y' THEN 'Y' ELSE 'N' END AS est_actif
FROM (
    SELECT * FROM utilisateurs_dynamique WHERE date_debut IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_utilisateur, date_debut
        ORDER BY date_export DESC, pays_utilisateur DESC NULLS LAST, secteur_activite DESC NULLS LAST,
                 est_actif DESC NULLS LAST) = 1)"""

PUBLISH_USER_REVENUE = f"""
SELECT id_utilisateur, {_SUM} AS total FROM {_BILLING} WHERE id_utilisateur IS NOT NULL
GROUP BY ALL HAVING total <> 0"""

COMPARE_REPORT_RUNS = f"""
SELECT *, CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed' ELSE 'changed' END AS status
FROM (
    SELECT id_utilisateur, nullif(sum(amount) FILTER (date_export < DATE '2025-07-01'), 0)::DECIMAL(28,2) AS old_total,
           nullif({_SUM}, 0) AS new_total
    FROM {_BILLING} WHERE id_utilisateur IS NOT NULL GROUP BY id_utilisateur)
WHERE old_total IS DISTINCT FROM new_total"""

LOAD_BILLING_EXPORT = f"""
SELECT file_name, line_no, {parse_id("f[1]")} AS id_utilisateur, {parse_id("f[2]")} AS id_service,
       {parse_id("f[3]")} AS id_localisation, {parse_id("f[4]")} AS id_date,
       {parse_id("f[5]")} AS id_mode_facturation, {_build_decimal_pair_sql(6)} AS total_brut,
       if(len(f) = 17, {_build_decimal_pair_sql(8)}, NULL) AS total_taxe, if(len(f) = 17, {_build_decimal_pair_sql(10)}, NULL) AS remise,
       if(len(f) = 17, {_build_decimal_pair_sql(12)}, NULL) AS total_net, if(len(f) = 17, {_build_decimal_pair_sql(14, 3)}, NULL) AS quantite_consommee,
       if(len(f) = 17, {_build_decimal_pair_sql(16, 4)}, NULL) AS prix_unitaire, len(f) < 17 AS is_ambiguous
FROM {_build_export_fields_sql("facturation")}
WHERE len(f) BETWEEN 11 AND 17 AND {_build_all_match_sql("f[1:5]", _OPTIONAL_ID_PATTERN)}"""

LOAD_ASSET_EXPORT = f"""
WITH RECURSIVE kept AS (
    SELECT * FROM {_build_export_fields_sql("actifs")}
    WHERE len(f) BETWEEN 10 AND 16 AND {_build_all_match_sql("f[1:4]", _OPTIONAL_ID_PATTERN)}),
readings(file_name, line_no, width, rest, a) AS (
    SELECT file_name, line_no, len(f), f[5:], []::DECIMAL(18,2)[] FROM kept
    UNION ALL
    SELECT file_name, line_no, width, rest[taken + 1:],
           list_append(a, {parse_comma_decimal("array_to_string(rest[1:taken], ',')")})
    FROM readings, (VALUES (1), (2)) AS sizes(taken) WHERE len(a) < 6 AND len(rest) >= taken),
settled AS (
    SELECT file_name, line_no, any_value(a) AS a FROM readings
    WHERE len(rest) = 0 AND list_count(a) = 6 AND (width = 16 OR abs(list_sum(a[2:5]) - a[1]) <= 0.02)
    GROUP BY file_name, line_no HAVING count(*) = 1)
SELECT file_name, line_no, {parse_id("f[1]")} AS id_service, {parse_id("f[2]")} AS id_localisation,
       {parse_id("f[3]")} AS id_ressource, {parse_id("f[4]")} AS id_date, a[1] AS cout_total,
       a[2] AS cout_electricite, a[3] AS cout_maintenance, a[4] AS cout_materiel, a[5] AS cout_personnel,
       a[6] AS cout_theorique_max, a IS NOT NULL AS is_resolved
FROM kept LEFT JOIN settled USING (file_name, line_no)"""

LOST_CENTS_AUDIT = f"""
SELECT id_service, count(*) AS n_rows, {_SUM} AS total_exact, sum(trunc(amount))::DECIMAL(28,2) AS total_truncated,
       (total_exact - total_truncated)::DECIMAL(28,2) AS lost
FROM (SELECT {parse_id("f[2]")} AS id_service, {_build_decimal_pair_sql(6)} AS amount FROM {_build_export_fields_sql("facturation")}
      WHERE len(f) = 17)
WHERE id_service IS NOT NULL AND amount IS NOT NULL GROUP BY id_service"""

JOIN_STAR = f"""
SELECT id_utilisateur, id_service, id_localisation, day, pays_utilisateur, nom_service, nom_az, amount AS total_brut
FROM {_BILLING} {_JOIN_COUNTRY} {_JOIN_SERVICE} {_JOIN_ZONE} {_JOIN_DAY}"""

BILLING_WITH_SERVICE_NAMES = f"""
SELECT id_service, id_utilisateur, id_date, amount AS total_brut, nom_service FROM {_BILLING} {_JOIN_SERVICE}"""

ACTIVE_USER_VERSIONS = f"""
SELECT id_utilisateur, secteur_activite, pays_utilisateur, date_debut FROM utilisateurs_dynamique WHERE {_IS_ACTIVE}"""

ACTIVE_USER_SUBTOTALS = f"""
SELECT id_utilisateur, pays_utilisateur, {_SUM} AS total FROM {_BILLING} {_JOIN_COUNTRY}
GROUP BY ALL HAVING total <> 0"""

ACTIVE_USER_REVENUE_SHARE = f"""
SELECT *, rank() OVER (ORDER BY total DESC) AS place,
       (sum(total) OVER (ORDER BY total DESC))::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS cumulative_share
FROM ({ACTIVE_USER_SUBTOTALS})"""

TOP_SERVICES_PER_COUNTRY = f"""
SELECT pays_utilisateur, row_number() OVER (PARTITION BY pays_utilisateur ORDER BY {_SUM} DESC, nom_service) AS pos,
       nom_service, {_SUM} AS revenue
FROM {_BILLING} {_JOIN_COUNTRY} {_JOIN_SERVICE}
GROUP BY pays_utilisateur, nom_service HAVING revenue <> 0 QUALIFY pos <= 3"""

SERVICE_MARGIN_BY_MONTH = f"""
WITH earned AS (SELECT nom_service, month, {_SUM} AS total FROM {_BILLING} {_JOIN_SERVICE} {_JOIN_DAY} GROUP BY ALL),
spent AS (SELECT nom_service, month, {_SUM} AS total FROM {_ASSETS} {_JOIN_SERVICE} {_JOIN_DAY} GROUP BY ALL)
SELECT nom_service, month, coalesce(earned.total, 0) AS revenue, coalesce(spent.total, 0) AS cost,
       (revenue - cost)::DECIMAL(28,2) AS margin
FROM earned FULL JOIN spent USING (nom_service, month) WHERE coalesce(earned.total, spent.total) IS NOT NULL"""

MONTHLY_SERVICE_REVENUE = f"""
SELECT nom_service, month, count(*) AS n_rows, {_SUM} AS revenue FROM {_BILLING} {_JOIN_SERVICE} {_JOIN_DAY}
WHERE amount IS NOT NULL GROUP BY nom_service, month"""

REVENUE_ROLLUP = f"""
SELECT (3 - grouping(year) - grouping(month) - grouping(categorie))::INTEGER AS level, year, month, categorie,
       count(*) AS n_rows, {_SUM} AS revenue, count(DISTINCT id_utilisateur) AS n_users
FROM (
    SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, categorie, id_utilisateur, amount
    FROM {_BILLING} {_JOIN_DAY} LEFT JOIN {_build_labels_sql("services", "id_service", "categorie")} USING (id_service)
    WHERE amount IS NOT NULL)
GROUP BY ROLLUP (year, month, categorie) HAVING count(*) > 0"""

REVENUE_BY_COUNTRY_AS_BILLED = f"""
SELECT nullif(country, '') AS pays_utilisateur, month, count(*) AS n_rows, {_SUM} AS revenue
FROM (
    SELECT month, amount, (
        SELECT pays_utilisateur FROM utilisateurs_dynamique v
        WHERE v.id_utilisateur = b.id_utilisateur AND date_debut <= day AND (date_fin IS NULL OR day < date_fin)
        ORDER BY date_debut DESC, pays_utilisateur DESC NULLS LAST LIMIT 1) AS country
    FROM {_BILLING} b {_JOIN_DAY} WHERE amount IS NOT NULL)
GROUP BY ALL"""

# The exact counts that `approx_distinct_users_by_service` estimates.
MONTHLY_USERS_BY_SERVICE = f"""
SELECT nom_service, month, count(*) AS n_rows, count(DISTINCT id_utilisateur) AS n_users
FROM facturation {_JOIN_SERVICE} {_JOIN_DAY} WHERE id_utilisateur IS NOT NULL
GROUP BY GROUPING SETS ((nom_service, month), (nom_service))"""

COST_BREAKDOWN_BY_ZONE = f"""
SELECT nom_az, component, coalesce(sum({parse_comma_decimal("written")}), 0)::DECIMAL(28,2) AS cost,
       cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY nom_az), 0)::DOUBLE AS share
FROM (
    SELECT nom_az, unnest(['electricite', 'maintenance', 'materiel', 'personnel']) AS component,
           unnest([cout_electricite, cout_maintenance, cout_materiel, cout_personnel]) AS written
    FROM actifs {_JOIN_ZONE})
GROUP BY nom_az, component"""

RESOURCE_COST_OVERRUNS = f"""
WITH daily AS (
    SELECT id_ressource, day, max(amount - {parse_comma_decimal("cout_theorique_max")}) AS excess FROM {_ASSETS} {_JOIN_DAY}
    WHERE id_ressource IS NOT NULL GROUP BY id_ressource, day HAVING excess > 0),
flagged AS (
    SELECT *, (lag(day) OVER (PARTITION BY id_ressource ORDER BY day) IS DISTINCT FROM day - 1)::INTEGER AS begins
    FROM daily)
SELECT id_ressource, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
       sum(excess)::DECIMAL(28,2) AS excess
FROM (SELECT *, sum(begins) OVER (PARTITION BY id_ressource ORDER BY day) AS stretch FROM flagged)
GROUP BY id_ressource, stretch HAVING n_days >= 3"""

ZONE_COST_FORECAST = f"""
WITH points AS (
    SELECT nom_az, day - (SELECT max(date_complete)::DATE FROM calendrier) AS x, sum(amount)::DOUBLE AS y
    FROM {_ASSETS} {_JOIN_ZONE} {_JOIN_DAY} WHERE amount IS NOT NULL GROUP BY nom_az, day),
trends AS (
    SELECT nom_az, count(*) AS n_days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY nom_az HAVING n_days >= 2)
SELECT nom_az, n_days, slope, list_sum([intercept + slope * ahead FOR ahead IN range(1, 31)]) AS next_30_days
FROM trends"""

RESOURCE_USAGE_AND_INCIDENTS = f"""
WITH samples AS (
    SELECT id_ressource, count(*) AS n, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu
    FROM (SELECT {parse_id("f[2]")} AS id_ressource, {parse_unsigned_int("f[7]", 3)} AS cpu FROM {_build_export_fields_sql("monitoring")}
          WHERE len(f) = 15)
    WHERE cpu IS NOT NULL GROUP BY id_ressource),
incidents AS (
    SELECT {parse_id("f[5]")} AS id_ressource, count(DISTINCT {parse_id("f[1]")}) AS n
    FROM {_build_export_fields_sql("incident")} WHERE len(f) BETWEEN 12 AND 15 AND NOT contains(file_name, 'monitoring')
    GROUP BY ALL HAVING n > 0)
SELECT id_ressource, coalesce(samples.n, 0) AS n_samples, avg_cpu, max_cpu, coalesce(incidents.n, 0) AS n_incidents
FROM samples FULL JOIN incidents USING (id_ressource) WHERE id_ressource IS NOT NULL"""

INCIDENT_COST_BY_ZONE = f"""
WITH latest AS (
    SELECT {parse_id("f[1]")} AS id_incident, {parse_id("f[4]")} AS id_localisation, {parse_unsigned_int("f[-1]")} AS n_hit,
           if(len(f) = 15, {_build_decimal_pair_sql(9)} + {_build_decimal_pair_sql(11)} + {_build_decimal_pair_sql(13)}, NULL) AS amount
    FROM {_build_export_fields_sql("incident")}
    WHERE NOT contains(file_name, 'monitoring') AND len(f) BETWEEN 12 AND 15 AND id_incident IS NOT NULL
      AND {_build_all_match_sql("f[1:8]", _OPTIONAL_ID_PATTERN)} AND (f[-1] = '' OR n_hit IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id_incident ORDER BY file_name DESC, line_no DESC) = 1)
SELECT nom_az, count(*) AS n_incidents, count(*) - count(amount) AS n_unpriced,
       coalesce(sum(n_hit), 0)::BIGINT AS n_users_hit, coalesce({_SUM}, 0) AS cost,
       rank() OVER (ORDER BY cost DESC) AS place
FROM latest {_JOIN_ZONE} GROUP BY nom_az"""

IDLE_RESOURCE_COSTS = f"""
WITH samples AS (
    SELECT {parse_id("f[2]")} AS id_ressource, {parse_unsigned_int("f[7]")} AS cpu FROM {_build_export_fields_sql("monitoring")}
    WHERE len(f) = 15 AND cpu IS NOT NULL AND {_build_all_match_sql("f[1:6] || [f[12]]", _OPTIONAL_ID_PATTERN)}
      AND {_build_all_match_sql("f[7:10] || f[14:15]", "[0-9]{0,9}")} AND regexp_full_match(f[13], '(-?[0-9]{{1,4}})?'))
SELECT *, cost * idle_share AS idle_cost
FROM (SELECT id_ressource, count(*) AS n_samples, avg((cpu < 20)::INTEGER) AS idle_share FROM samples GROUP BY ALL)
JOIN (SELECT id_ressource, {_SUM} AS cost FROM {_ASSETS} WHERE amount IS NOT NULL GROUP BY ALL) USING (id_ressource)"""


def _build_coverage_sql(
    report: str,
    facts: str,
    dimension: str,
    key: str,
    label: str,
    is_active: str = "true",
) -> str:
    return f"""
    SELECT '{report}' AS report, amount,
           CASE WHEN {key} IS NULL THEN 'null_id'
                WHEN {key} NOT IN (SELECT {key} FROM {dimension}) THEN 'unknown_id'
                WHEN {key} NOT IN (SELECT {key} FROM {dimension} WHERE {is_active}) THEN 'inactive'
                WHEN {key} NOT IN (SELECT {key} FROM {dimension} WHERE {is_active} AND {label} <> '') THEN 'no_label'
                WHEN amount IS NULL THEN 'bad_amount' ELSE 'counted' END AS outcome
    FROM {facts}"""


_OUTCOMES = " UNION ALL ".join(
    [
        _build_coverage_sql(
            "revenue_by_service", _BILLING, "services", "id_service", "nom_service"
        ),
        _build_coverage_sql(
            "revenue_by_country",
            _BILLING,
            "utilisateurs_dynamique",
            "id_utilisateur",
            "pays_utilisateur",
            _IS_ACTIVE,
        ),
        _build_coverage_sql(
            "cost_by_zone", _ASSETS, "localisation", "id_localisation", "nom_az"
        ),
        _build_coverage_sql("cost_by_month", _ASSETS, "calendrier", "id_date", "mois"),
    ]
)

MART_COVERAGE_AUDIT = f"""
SELECT report, outcome, count(*) AS n_rows, coalesce({_SUM}, 0) AS amount FROM ({_OUTCOMES}) GROUP BY report, outcome"""

BILLING_ROW_AUDIT = f"""
SELECT date_export, sum(copies - 1)::BIGINT AS n_repeat, count(*) FILTER (gap IS NULL) AS n_unreadable,
       count(*) FILTER (gap > 0.01) AS n_unbalanced, count(*) FILTER (gap <= 0.01) AS n_sound
FROM (
    SELECT date_export, copies, abs({parse_comma_decimal("total_brut")} + {parse_comma_decimal("total_taxe")}
                                    - {parse_comma_decimal("remise")} - {parse_comma_decimal("total_net")}) AS gap
    FROM (SELECT *, count(*) AS copies FROM facturation GROUP BY ALL))
GROUP BY date_export"""

SUPPORT_AGENT_WORKLOAD = f"""
WITH incidents AS (
    SELECT {parse_id("f[1]")} AS id_incident, CASE WHEN len(f) = 15 THEN {_build_decimal_pair_sql(9)}::DOUBLE END AS amount
    FROM {_build_export_fields_sql("incident")} WHERE len(f) BETWEEN 12 AND 15 AND id_incident IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_incident ORDER BY file_name DESC, line_no DESC) = 1
), interventions AS (
    SELECT DISTINCT {parse_id("f[1]")} AS id_agent, {parse_id("f[2]")} AS id_incident
    FROM {_build_export_fields_sql("intervention", "export_lines")} WHERE len(f) = 3 AND id_agent IS NOT NULL)
SELECT id_agent, count(*) AS n_incidents, count(*) - count(amount) AS n_unpriced, sum(share) AS workload,
       coalesce(sum(share * amount), 0) AS cost
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY id_incident) AS share
      FROM incidents LEFT JOIN interventions USING (id_incident))
GROUP BY id_agent"""

USER_COST_CHARGEBACK = f"""
WITH pools AS (
    SELECT id_service, month, sum(amount)::DOUBLE AS pool FROM {_ASSETS} {_JOIN_DAY}
    WHERE amount IS NOT NULL AND id_service IS NOT NULL GROUP BY ALL
), consumers AS (
    SELECT id_service, month, id_utilisateur, sum({parse_comma_decimal("quantite_consommee", 3)}) AS used
    FROM facturation {_JOIN_DAY} WHERE id_utilisateur IS NOT NULL GROUP BY ALL HAVING used > 0)
SELECT id_utilisateur, month, count(*) AS n_services, sum(pool * coalesce(share, 1)) AS cost
FROM (SELECT *, used / sum(used) OVER (PARTITION BY id_service, month) AS share
      FROM pools LEFT JOIN consumers USING (id_service, month))
GROUP BY ALL"""

_SIGNUP_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

USER_COHORT_RETENTION = f"""
WITH members AS (
    SELECT {parse_id("f[1]")} AS id_utilisateur, date_trunc('month', min(try_cast(f[9] AS TIMESTAMP)))::DATE AS cohort
    FROM {_build_export_fields_sql("utilisateurs_statique", "export_lines")}
    WHERE len(f) = 9 AND id_utilisateur IS NOT NULL AND regexp_full_match(f[9], '{_SIGNUP_TIMESTAMP_PATTERN}') AND f[9] >= '0001'
    GROUP BY ALL HAVING cohort IS NOT NULL)
SELECT cohort, month, cohort_size, count(DISTINCT id_utilisateur) AS n_billed, n_billed / cohort_size AS retention,
       coalesce({_SUM}, 0) AS revenue
FROM {_BILLING} {_JOIN_DAY}
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM members) USING (id_utilisateur)
GROUP BY cohort, month, cohort_size"""
