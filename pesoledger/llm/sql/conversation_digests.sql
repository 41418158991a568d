-- What must read back from the windows of each conversation in the table "turns".
SELECT
    conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text))
        AS turns_sha256,
    sum(length(target))::BIGINT AS loss_chars,
    sha256(string_agg(target, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256
FROM (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
        CASE WHEN role = 'assistant' THEN coalesce(text, '') ELSE '' END AS target
    FROM turns
)
GROUP BY conv_id
