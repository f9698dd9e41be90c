"""DuckDB reference queries that the tests use to verify the results of the loading jobs."""

from tallyard.schema import SALES

_DECLARED_COLUMNS = ",\n".join(
    f"    ('{spec.name}', {len(spec.value_fields)}, {position}, '{field.name}', "
    f"'{field.type.simpleString()}', {field.required}, {field.limit or 'NULL'}, "
    f"nullif('{field.parent or ''}', ''))"
    for spec in SALES
    for position, field in enumerate(spec.value_fields, 1)
)

_LITERAL = r"'(?:[^']|'')*'|-?[0-9]+(?:\.[0-9]+)?|[Nn][Uu][Ll][Ll]"

_PARSED_CTES = rf"""
named AS (
    SELECT *, regexp_extract(line_text, '^INSERT INTO ([^ ]+)', 1) AS table_name FROM dump_line
), tails AS (
    SELECT *, substr(line_text, length('INSERT INTO ' || table_name) + 1) AS tail
    FROM named WHERE table_name <> ''
), parsed AS (
    SELECT line_id, file_name, table_name,
        regexp_full_match(
            tail, $$ VALUES \( *(?:{_LITERAL}) *(?:, *(?:{_LITERAL}) *)*\);\r?$$
        ) AS well_formed,
        CASE WHEN well_formed THEN [
            CASE WHEN x[1] = '''' THEN replace(substr(x, 2, length(x) - 2), '''''', '''')
                 WHEN upper(x) <> 'NULL' THEN x END
            FOR x IN regexp_extract_all(tail, $${_LITERAL}$$)
        ] END AS vals
    FROM tails
)"""

# Requires inserts(id, table_name, vals). Defines their typed values and row-level validation errors.
VALIDATION_CTES = rf"""
declared(table_name, arity, place, column_name, type, required, max_length, parent) AS (VALUES
{_DECLARED_COLUMNS}
), texts AS (
    SELECT id, declared.*, vals[place] AS raw
    FROM inserts JOIN declared USING (table_name) WHERE len(vals) = arity
), cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN CASE type
            WHEN 'bigint' THEN try_cast(raw AS BIGINT)
            WHEN 'int' THEN try_cast(raw AS INTEGER)
            WHEN 'smallint' THEN try_cast(raw AS SMALLINT) END
        END AS integer_value,
        CASE WHEN type = 'decimal(15,2)' AND regexp_full_match(raw, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(try_cast(raw AS DECIMAL(38, 2)) AS DECIMAL(15, 2))
        END AS money_value,
        CASE WHEN type = 'date' AND raw >= '0001'
            AND regexp_full_match(raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast(raw AS DATE)
        END AS date_value,
        type <> 'string' AND raw IS NOT NULL
            AND integer_value IS NULL AND money_value IS NULL AND date_value IS NULL AS failed
    FROM texts
), own_faults(id, rank, place, reason, column_name) AS (
    SELECT id, 1, 0, 'arity', NULL FROM inserts ANTI JOIN cells USING (id)
    UNION ALL SELECT id, 2, place, 'type', column_name FROM cells WHERE failed
    UNION ALL SELECT id, 3, place, 'required', column_name FROM cells WHERE required AND raw IS NULL
    UNION ALL SELECT id, 4, place, 'length', column_name FROM cells
        WHERE length(rtrim(raw, ' ')) > max_length
), links AS (
    SELECT id, place, column_name, parent, integer_value AS parent_key
    FROM cells WHERE parent IS NOT NULL AND integer_value IS NOT NULL
)"""

STORED_KEYS_CTE = "stored(table_name, row_key) AS (\n{}\n)".format(
    "\n    UNION ALL\n".join(
        f"    SELECT '{s.name}', {s.key} FROM {s.name}" for s in SALES
    )
)

# Requires parsed(line_id, table_name, well_formed, vals).
_INSERT_OUTCOME_CTES = f"""
inserts AS (
    SELECT line_id AS id, *, row_number() OVER (PARTITION BY table_name ORDER BY line_id) AS row_key
    FROM parsed WHERE table_name IN {tuple(SALES.names)}
), {VALIDATION_CTES},
resolved AS (
    SELECT links.*, p.id AS parent_id
    FROM links LEFT JOIN inserts p ON p.table_name = parent AND p.row_key = parent_key
), faults AS (
    FROM own_faults
    UNION ALL SELECT id, 0, 0, 'malformed', NULL FROM inserts WHERE NOT well_formed
    UNION ALL SELECT id, 5, place, 'missing_parent', column_name FROM resolved
        WHERE parent_id IS NULL
), rejected(id) AS (
    SELECT id FROM faults
    UNION SELECT resolved.id FROM resolved JOIN rejected ON parent_id = rejected.id
), accepted AS (
    FROM inserts ANTI JOIN rejected USING (id)
), table_names AS (
    SELECT DISTINCT table_name FROM declared
), loaded_lines AS (
    SELECT row_key AS order_line_id,
        max(integer_value) FILTER (column_name = 'order_id') AS order_id,
        max(integer_value) FILTER (column_name = 'product_id') AS product_id,
        max(integer_value) FILTER (column_name = 'quantity')::INTEGER AS quantity,
        max(money_value) AS unit_price,
        max(integer_value) FILTER (column_name = 'line_number')::SMALLINT AS line_number
    FROM accepted JOIN cells USING (id, table_name) WHERE table_name = 'order_line' GROUP BY row_key
)"""

_VALIDATED_SCRIPT_CTES = f"WITH RECURSIVE {_PARSED_CTES}, {_INSERT_OUTCOME_CTES}"

PARSE_INSERT_SCRIPT = f"WITH {_PARSED_CTES} FROM parsed"

ASSIGN_IDENTITY_KEYS = (
    f"{_VALIDATED_SCRIPT_CTES} SELECT line_id, table_name, row_key FROM inserts"
)

REBUILD_DATABASE = f"""{_VALIDATED_SCRIPT_CTES}
SELECT t.table_name, count(i.id) AS inserts_read, count(a.id) AS accepted,
    count(i.id) - count(a.id) AS rejected, coalesce(sum(a.row_key), 0)::BIGINT AS key_sum
FROM table_names t LEFT JOIN inserts i USING (table_name) LEFT JOIN accepted a USING (id)
GROUP BY ALL
"""

QUARANTINE_REJECTED_INSERTS = f"""{_VALIDATED_SCRIPT_CTES},
reasons AS (
    FROM faults
    UNION ALL SELECT id, 6, place, 'rejected_parent', column_name FROM resolved
        WHERE parent_id IN (FROM rejected)
)
SELECT line_id, file_name, table_name, row_key, reason, column_name
FROM inserts JOIN reasons USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY rank, place) = 1
UNION ALL
SELECT line_id, file_name, table_name, NULL, 'unknown_table', NULL
FROM parsed ANTI JOIN table_names USING (table_name)
"""

RESUME_DATABASE_LOAD = f"{_VALIDATED_SCRIPT_CTES} FROM loaded_lines"

STRICT_LOAD_OR_ABORT = f"""{_VALIDATED_SCRIPT_CTES}, {STORED_KEYS_CTE}
SELECT table_name, count(f.id) AS faulty_inserts, min(f.id) AS first_faulty_line,
    NOT EXISTS (FROM faults) AS published,
    CASE WHEN EXISTS (FROM faults)
        THEN (SELECT count(*) FROM stored WHERE stored.table_name = t.table_name)
        ELSE count(i.id)
    END AS target_rows
FROM table_names t
LEFT JOIN inserts i USING (table_name)
LEFT JOIN (SELECT DISTINCT id FROM faults) f USING (id)
GROUP BY t.table_name
"""

SCRIPT_TO_SALES_REPORT = f"""{_VALIDATED_SCRIPT_CTES}
SELECT c.row_key AS category_id, year(try_cast(o.vals[1] AS DATE))::INTEGER AS order_year,
    c.vals[1] AS category_name, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
    sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue
FROM loaded_lines
JOIN accepted o ON o.table_name = 'sales_order' AND o.row_key = order_id
JOIN accepted p ON p.table_name = 'product' AND p.row_key = product_id
JOIN accepted c ON c.table_name = 'category' AND c.row_key = try_cast(p.vals[3] AS BIGINT)
GROUP BY ALL
"""

_CORRECTED_VALUES = " ".join(
    f"WHEN table_name = '{spec.name}' AND len(vals) = {len(spec.value_fields)} THEN ["
    + ", ".join(
        (
            f"if(length(rtrim({value}, ' ')) > {field.limit}, left({value}, {field.limit}), {value})"
            if field.limit
            else {
                "date": rf"regexp_replace({value}, '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1')",
                "decimal(15,2)": f"replace({value}, ',', '.')",
            }.get(field.type.simpleString(), value)
        )
        for position, field in enumerate(spec.value_fields, 1)
        for value in [f"vals[{position}]"]
    )
    + "]"
    for spec in SALES
)

REPLAY_QUARANTINED_INSERTS = f"""
WITH RECURSIVE parsed AS (
    SELECT * REPLACE (CASE {_CORRECTED_VALUES} ELSE vals END AS vals), vals AS written
    FROM ({PARSE_INSERT_SCRIPT})
), {_INSERT_OUTCOME_CTES}
SELECT line_id, table_name, row_key, vals IS DISTINCT FROM written AS corrected,
    id NOT IN (FROM rejected) AS admitted
FROM inserts WHERE id IN ({_VALIDATED_SCRIPT_CTES} FROM rejected)
"""

_STORED_REFERENCES = " UNION ALL ".join(
    f"SELECT '{spec.name}', {spec.key}, {[field.parent for field in spec.foreign_keys]}::VARCHAR[],"
    f" [{', '.join(field.name for field in spec.foreign_keys)}]::BIGINT[] FROM {spec.name}"
    for spec in SALES
)

CONSOLIDATE_DATABASES = f"""{_VALIDATED_SCRIPT_CTES},
stored(table_name, row_key, parents, parent_keys) AS ({_STORED_REFERENCES}),
offsets AS (
    SELECT table_name, max(row_key) AS shift FROM (
        SELECT table_name, row_key FROM stored
        UNION ALL SELECT unnest(parents), unnest(parent_keys) FROM stored
        UNION ALL SELECT table_name, 0 FROM table_names
    ) GROUP BY ALL
), moved AS (
    SELECT id, list(integer_value + shift ORDER BY place) AS parent_keys
    FROM cells SEMI JOIN accepted USING (id) JOIN offsets ON offsets.table_name = parent GROUP BY id
)
SELECT table_name, row_key, NULL::BIGINT AS script_key, parent_keys FROM stored
UNION ALL
SELECT table_name, row_key + shift, row_key, coalesce(parent_keys, [])
FROM accepted JOIN offsets USING (table_name) LEFT JOIN moved USING (id)
"""

QUEUED_INSERTS_CTE = """inserts AS (
    SELECT DISTINCT insert_id AS id, received_at, target_table AS table_name, vals FROM insert_queue
)"""

BIND_POSITIONAL_VALUES = f"""
WITH {QUEUED_INSERTS_CTE}
SELECT id AS insert_id, coalesce(len(vals), 0)::INTEGER AS value_count, value_count = 6 AS arity_ok,
    if(arity_ok, vals[1], NULL) AS order_date, if(arity_ok, vals[2], NULL) AS expected_date,
    if(arity_ok, vals[3], NULL) AS delivery_date, if(arity_ok, vals[4], NULL) AS status,
    if(arity_ok, vals[5], NULL) AS comments, if(arity_ok, vals[6], NULL) AS client_id
FROM inserts WHERE table_name = 'sales_order'
"""

COERCE_DECLARED_TYPES = f"""
WITH {QUEUED_INSERTS_CTE}, {VALIDATION_CTES}
SELECT id AS insert_id, column_name, table_name, raw AS raw_value,
    integer_value, money_value, date_value, failed
FROM cells WHERE type <> 'string'
"""

APPEND_QUEUED_INSERTS = f"""
WITH RECURSIVE {QUEUED_INSERTS_CTE}, {VALIDATION_CTES}, {STORED_KEYS_CTE},
keyed AS (
    SELECT id, table_name, row_number() OVER (PARTITION BY table_name ORDER BY received_at, id)
        + (SELECT coalesce(max(row_key), 0) FROM stored WHERE table_name = i.table_name) AS row_key
    FROM inserts i WHERE table_name IN ('client', 'sales_order', 'order_line', 'payment')
), unstored AS (
    SELECT links.id, keyed.id AS parent_id
    FROM links
    ANTI JOIN stored ON stored.table_name = parent AND stored.row_key = parent_key
    LEFT JOIN keyed ON keyed.table_name = parent AND keyed.row_key = parent_key
), rejected(id) AS (
    (SELECT id FROM own_faults UNION SELECT id FROM unstored WHERE parent_id IS NULL)
    UNION SELECT unstored.id FROM unstored JOIN rejected ON parent_id = rejected.id
)
SELECT id AS insert_id, table_name, row_key, coalesce(
    (SELECT arg_min(reason, rank) FROM own_faults WHERE own_faults.id = keyed.id),
    if(id IN (FROM rejected), 'reference', 'accepted')
) AS outcome
FROM keyed
"""


def _build_export_sql(spec) -> str:
    literals, joins = [], []
    for field in spec.value_fields:
        value = f"t.{field.name}"
        if field.parent:
            joins.append(
                f"LEFT JOIN places {field.name}s ON {field.name}s.table_name = '{field.parent}'"
                f" AND {field.name}s.row_key = {value}"
            )
            value = f"if({value} IS NULL, NULL, coalesce({field.name}s.place, 0))"
        elif not field.is_number:
            value = f"replace({value}::VARCHAR, chr(39), chr(39) || chr(39))"
            value = rf"replace(replace({value}, chr(13), '\r'), chr(10), '\n')"
            value = f"chr(39) || {value} || chr(39)"
        literals.append(f"coalesce(({value})::VARCHAR, 'NULL')")
    return (
        f"SELECT '{spec.name}', t.{spec.key}, 'INSERT INTO {spec.name} VALUES ('"
        f" || concat_ws(',', {', '.join(literals)}) || ');' FROM {spec.name} t {' '.join(joins)}"
    )


EXPORT_INSERT_SCRIPT = f"""
WITH {STORED_KEYS_CTE},
places AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY row_key) AS place FROM stored
), statements(table_name, source_key, statement) AS (
    {" UNION ALL ".join(map(_build_export_sql, SALES))}
)
SELECT row_number() OVER (ORDER BY list_position({SALES.names}, table_name), source_key)
    AS line_no, *
FROM statements
"""
