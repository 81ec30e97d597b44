SELECT target, cores::DOUBLE AS target_cores, memory_gb::DOUBLE AS target_memory_gb
FROM (VALUES
    ('DL360-10-low', 48, 768),
    ('DL360-10-high', 48, 1536),
    ('DL580-10-low', 96, 1536),
    ('DL580-10-high', 96, 3072),
    ('Oversize', 112, 3072),
    ('', NULL, NULL)
) AS catalog (target, cores, memory_gb)
