"""DuckDB SQL for the creator identity resolution queries."""

from reachledger.queries.exact_sql import AVG_ER, TOTAL_SPEND, TOTAL_VIEWS

CREATOR_TOTALS = f"""
WITH sides AS (
    SELECT trim(lower(creator_handle), ' ') AS creator_key, platform, {TOTAL_VIEWS}, {TOTAL_SPEND}, {AVG_ER},
           max(audience_size) AS audience
    FROM video_facts WHERE creator_key != '' GROUP BY 1, 2)
SELECT creator_key, y.total_views AS youtube_views, t.total_views AS tiktok_views,
       y.total_spend AS youtube_spend, t.total_spend AS tiktok_spend, y.avg_er AS youtube_er,
       t.avg_er AS tiktok_er, coalesce(y.audience, 0) + coalesce(t.audience, 0) AS total_audience
FROM (FROM sides WHERE platform = 'YouTube') y
FULL JOIN (FROM sides WHERE platform = 'TikTok') t USING (creator_key)"""

# DuckDB's edit distance is byte-based, so check explicitly for a single-character edit instead.
HANDLE_MATCHES = r"""
WITH handles AS (
    SELECT DISTINCT platform, creator_handle,
           regexp_replace(regexp_replace(lower(creator_handle), '[^\pL\p{Nd}]', '', 'g'), '[yt]t$', '') AS stem
    FROM video_facts WHERE stem != '')
SELECT y.creator_handle AS youtube_creator, t.creator_handle AS tiktok_creator,
       (y.stem != t.stem)::INTEGER AS stem_distance
FROM handles y JOIN handles t ON abs(length(y.stem) - length(t.stem)) <= 1
WHERE y.platform = 'YouTube' AND t.platform = 'TikTok' AND y.creator_handle != t.creator_handle
  AND (y.stem = t.stem OR least(length(y.stem), length(t.stem)) >= 6 AND list_bool_or(list_transform(
       range(length(y.stem) + 1),
       lambda i: y.stem[:i] = t.stem[:i] AND (y.stem[i + 2:] IN (t.stem[i + 1:], t.stem[i + 2:])
                                              OR y.stem[i + 1:] = t.stem[i + 2:]))))"""

IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT creator_handle, unnest(['spelling ' || lower(creator_handle), account]) AS link
    FROM (SELECT creator_handle, 'channel ' || nullif(channel_id, '') AS account FROM youtube_raw
          UNION SELECT creator_handle, 'account ' || nullif(tiktok_handle, '') FROM tiktok_raw)
    WHERE creator_handle != ''),
reachable (creator_handle, other) AS (
    SELECT creator_handle, creator_handle FROM links
    UNION
    SELECT reachable.creator_handle, far.creator_handle
    FROM reachable JOIN links near ON near.creator_handle = reachable.other JOIN links far USING (link))
SELECT creator_handle, min(other) AS group_handle, count(*) AS group_size FROM reachable GROUP BY 1"""
