WITH parts AS (
    SELECT row_id, origin, trim(cell, ' ') AS cell, regexp_extract(
        cell, '(?:^|[^0-9.])([0-9]{1,9}(?:\.[0-9]+)?) *([GgMm])[Hh][Zz]', ['number', 'unit']
    ) AS found
    FROM server_list UNPIVOT (cell FOR origin IN (cpu_speed, cpu_model_alt))
),
speeds AS (
    SELECT row_id, origin, floor(
        CASE WHEN regexp_full_match(cell, '[0-9]{1,9}(\.[0-9]+)?') THEN cell::DECIMAL(34, 24)
             WHEN found.unit IN ('G', 'g') THEN found.number::DECIMAL(34, 24) * 1000
             WHEN found.unit IN ('M', 'm') THEN found.number::DECIMAL(34, 24) END
    )::BIGINT AS cpu_mhz
    FROM parts
    WHERE cpu_mhz IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY origin != 'cpu_speed') = 1
)
SELECT row_id, cpu_mhz, origin FROM server_list LEFT JOIN speeds USING (row_id)
