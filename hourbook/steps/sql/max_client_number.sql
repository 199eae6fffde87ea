SELECT unnest(['monthly', 'weekly']) AS job,
    unnest([last_strict, last_lenient])::BIGINT AS max_number, last_pos + 1 AS next_pos
FROM registry_end
