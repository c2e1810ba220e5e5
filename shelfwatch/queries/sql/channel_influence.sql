WITH RECURSIVE folded AS (
    SELECT translate(COLUMNS('channel_name|message_text'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM raw_messages
),
nodes AS (SELECT DISTINCT trim(channel_name, ' ') AS node FROM folded WHERE node <> ''),
edges AS (
    SELECT DISTINCT * FROM (
        SELECT trim(channel_name, ' ') AS source,
               unnest(regexp_extract_all(message_text, '@([a-z0-9_]+)', 1)) AS target
        FROM folded
    )
    WHERE source NOT IN ('', target) AND target IN (SELECT node FROM nodes)
),
degrees AS (
    SELECT node, count(*) OVER () AS n,
           (SELECT count(*) FROM edges WHERE target = node) AS mentioned_by,
           (SELECT count(*) FROM edges WHERE source = node) AS mentions
    FROM nodes
),
ranks AS (
    SELECT *, 1 / n AS score, 0 AS step FROM degrees
    UNION ALL
    SELECT node, n, mentioned_by, mentions,
           0.15 / n + 0.85 * (coalesce(received, 0)
               + coalesce(sum(score) FILTER (mentions = 0) OVER (), 0) / n),
           step + 1
    FROM ranks LEFT JOIN (
        SELECT target, sum(score / mentions) AS received
        FROM ranks JOIN edges ON source = node GROUP BY target
    ) ON target = node
    WHERE step < 20
)
SELECT node AS channel_name, mentioned_by, mentions, score FROM ranks WHERE step = 20
