"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a self-contained query over the input tables registered as
views under their own names. It states the result plainly, with window
functions and full joins, and serves as an independent check of the
DataFrame jobs in jobs.py, which compute the same results with plans that
scale. The text expressions are generated from the same fold table and
patterns as the column expressions in functions/text.py.
"""

from __future__ import annotations

from ..functions import text as tx

AUDIO = ", ".join(f"'{s}'" for s in tx.AUDIO_SUFFIXES)
INGEST = ", ".join(f"'{s}'" for s in tx.INGEST_SUFFIXES)
WS = r"[\s\p{Z}\x{85}]"


def fold(x: str) -> str:
    s = rf"regexp_replace({x}, '(\p{{Latin}})[\x{{0300}}-\x{{036F}}]+', '\1', 'g')"
    s = f"translate({s}, '{tx.FOLD_FROM}', '{tx.FOLD_TO}')"
    for ch, rep in tx.FOLD_MULTI.items():
        s = f"replace({s}, '{ch}', '{rep}')"
    return s


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def canon(x: str) -> str:
    s = fold(f"coalesce({x}, '')")
    s = rf"regexp_replace({s}, '[\p{{Pd}}\x{{2212}}]', '-', 'g')"
    s = rf"regexp_replace({s}, '(?i)\(feat\..*?\)', '', 'g')"
    s = rf"regexp_replace({s}, '(?is)-{WS}*(remaster|remix|edit|mix).*', '')"
    s = rf"regexp_replace(lower({s}), '[^\p{{L}}\p{{N}}]+', ' ', 'g')"
    return f"trim({s})"


def safe(x: str, fallback: str) -> str:
    s = strip(rf"""regexp_replace({fold(strip(x))}, '[<>:"/\\|?*]', '', 'g')""")
    return f"(CASE WHEN {s} IS NULL OR {s} IN ('', '.', '..') THEN {fallback} ELSE {s} END)"


def name(p: str) -> str:
    return f"regexp_extract({p}, '([^/]*)$', 1)"


def stem(p: str) -> str:
    n = name(p)
    return rf"(CASE WHEN regexp_matches({n}, '^.+\.[^./]+$') THEN regexp_extract({n}, '^(.+)\.[^./]+$', 1) ELSE {n} END)"


def suffix(p: str) -> str:
    return rf"lower(regexp_extract({name(p)}, '^.+\.([^.]*)$', 1))"


def parent(p: str) -> str:
    return f"(CASE WHEN contains({p}, '/') THEN regexp_extract({p}, '([^/]*)/[^/]*$', 1) ELSE 'Music' END)"


def folder(p: str) -> str:
    return f"(CASE WHEN contains({p}, '/') THEN regexp_extract({p}, '^(.*)/[^/]*$', 1) ELSE '' END)"


def tag(n: str) -> str:
    return f"list_filter(tags, lambda t: t.name = '{n}')[1].\"values\"[1]"


def pname(f: str) -> str:
    return strip(f"translate({stem(f)}, '_', ' ')")


def playlist_file(n: str) -> str:
    return f"{safe(f'translate({n}, {chr(39)}_{chr(39)}, {chr(39)} {chr(39)})', chr(39) + 'Playlist' + chr(39))} || '.m3u8'"


def index_ctes(files: str = "library_files") -> str:
    """CTEs lib_tags -> idx: the library index over a file table."""
    return f"""
lib_tags AS (
  SELECT file_path, length_s,
         coalesce({tag('TPE1')}, {tag('artist')}) AS a,
         coalesce({tag('TIT2')}, {tag('title')}) AS t,
         coalesce({tag('TALB')}, {tag('album')}) AS al
  FROM {files} WHERE {suffix('file_path')} IN ({AUDIO})
),
idx0 AS (
  SELECT file_path,
         CASE WHEN a IS NULL OR a = '' THEN {parent('file_path')} ELSE a END AS artist_raw,
         CASE WHEN t IS NULL OR t = '' THEN {stem('file_path')} ELSE t END AS title_raw,
         al AS album_raw,
         CASE WHEN length_s IS NULL OR length_s = 0 THEN NULL
              ELSE CAST(round_even(length_s * 1000, 0) AS BIGINT) END AS duration_ms
  FROM lib_tags
),
idx AS (
  SELECT file_path, artist_raw, title_raw, album_raw, {canon('artist_raw')} AS artist_canonical,
         {canon('title_raw')} AS title_canonical, duration_ms FROM idx0
)"""


ENTRY_CTES = f"""
ent0 AS (
  SELECT *, {pname('source_file')} AS playlist_name,
         source_file = 'Liked_Songs.csv' AS is_liked,
         regexp_matches(source_file, '^Your_Top_Songs_[0-9]{{4}}\\.csv$') AS is_top_songs,
         coalesce({strip("split_part(artist_names, ';', 1)")}, '') AS primary_artist
  FROM playlist_rows
),
ent AS (SELECT *, {canon('primary_artist')} AS artist_canonical, {canon('track_name')} AS title_canonical FROM ent0)"""


def matched_cte(tolerance: str = "3000", index: str = "idx", label: str = "m") -> str:
    bad = ("FALSE" if tolerance == "NULL" else
           f"(e.duration_ms IS NOT NULL AND i.duration_ms IS NOT NULL AND abs(e.duration_ms - i.duration_ms) > {tolerance})")
    return f"""
{label} AS (
  SELECT e.*, CASE WHEN {bad} THEN NULL ELSE i.file_path END AS file_path,
         i.artist_raw, i.title_raw, i.album_raw,
         CASE WHEN {bad} THEN NULL ELSE i.duration_ms END AS duration_ms_local
  FROM ent e LEFT JOIN {index} i
    ON e.artist_canonical = i.artist_canonical AND e.title_canonical = i.title_canonical
)"""


BASE = f"WITH {index_ctes()},{ENTRY_CTES},{matched_cte()}"


def shopping(m: str = "m") -> str:
    return f"""
SELECT artist_canonical, title_canonical,
       first(primary_artist ORDER BY source_file, row_ord) AS Artist,
       first(track_name ORDER BY source_file, row_ord) FILTER (WHERE track_name IS NOT NULL) AS Title,
       CASE WHEN bool_or(album_name <> '') THEN
            first(album_name ORDER BY source_file, row_ord) FILTER (WHERE album_name IS NOT NULL) END AS Album,
       first(duration_ms ORDER BY source_file, row_ord) FILTER (WHERE duration_ms IS NOT NULL) AS Duration_ms,
       count(DISTINCT playlist_name) AS Playlists_Count,
       array_to_string(list_sort(list(DISTINCT playlist_name)), '; ') AS Playlists,
       bool_or(is_liked) AS Is_Liked, bool_or(is_top_songs) AS Is_Top_Songs
FROM {m} WHERE file_path IS NULL GROUP BY artist_canonical, title_canonical"""


SHOPPING_COLUMNS = "Artist, Title, Album, Duration_ms, Playlists_Count, Playlists, Is_Liked, Is_Top_Songs"
SHOPPING_ORDER = "Playlists_Count DESC, Is_Liked DESC, Artist, Title"

MERGED_CTE = """
merged AS (
  SELECT file_path, size_bytes, modified_at, tags, length_s, read_error FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY src DESC, observed_at DESC, change_id DESC) AS rn
    FROM (
      SELECT file_path, 0 AS src, NULL::TIMESTAMPTZ AS observed_at, NULL::BIGINT AS change_id, 'upsert' AS kind,
             size_bytes, modified_at, tags, length_s, read_error FROM library_files
      UNION ALL
      SELECT file_path, 1, observed_at, change_id, kind, size_bytes, modified_at, tags, length_s, read_error
      FROM library_changes WHERE kind IN ('upsert', 'delete') {asof}
    )
  ) WHERE rn = 1 AND kind = 'upsert'
)"""


def merged_cte(asof: str = "") -> str:
    return MERGED_CTE.replace("{asof}", asof)


LIBRARY_INDEX_BUILD = f"WITH {index_ctes()} SELECT * FROM idx"

PLAYLIST_ENTRIES_LOAD = f"""WITH {ENTRY_CTES}
SELECT source_file, row_ord, track_uri, track_name, artist_names, album_name, duration_ms, position, added_at,
       playlist_name, is_liked, is_top_songs, primary_artist, artist_canonical, title_canonical FROM ent"""

TRACK_MATCHING = f"""{BASE}
SELECT source_file, row_ord, track_uri, track_name, artist_names, album_name, duration_ms, position, added_at,
       playlist_name, is_liked, is_top_songs, primary_artist, artist_canonical, title_canonical,
       file_path, artist_raw, title_raw, album_raw, duration_ms_local FROM m"""

SHOPPING_LIST = f"{BASE} SELECT {SHOPPING_COLUMNS} FROM ({shopping()}) ORDER BY {SHOPPING_ORDER}"

SHOPPING_LIST_ANY_DURATION = (f"WITH {index_ctes()},{ENTRY_CTES},{matched_cte('NULL')} "
                              f"SELECT {SHOPPING_COLUMNS} FROM ({shopping()}) ORDER BY {SHOPPING_ORDER}")

SHOPPING_LIST_PREVIEW = f"""{BASE}
SELECT row_number() OVER (ORDER BY {SHOPPING_ORDER}) AS rank, {SHOPPING_COLUMNS}
FROM ({shopping()}) ORDER BY rank LIMIT 5"""

ORPHANS = """
SELECT i.* FROM idx i WHERE NOT EXISTS (
  SELECT 1 FROM ent e WHERE e.artist_canonical = i.artist_canonical AND e.title_canonical = i.title_canonical)"""

ORPHANED_TRACKS = f"""WITH {index_ctes()},{ENTRY_CTES}
SELECT artist_raw AS Artist, title_raw AS Title, album_raw AS Album, duration_ms AS Duration_ms, file_path
FROM ({ORPHANS}) ORDER BY artist_canonical, title_canonical, file_path"""

STATS = """
SELECT playlist_name, count(*) AS Total_Tracks, count(file_path) AS Matched_Tracks,
       bool_or(is_liked) AS Liked_Snapshot, bool_or(is_top_songs) AS Top_Songs_Snapshot,
       count(*) - count(file_path) AS Missing_Tracks,
       round_even(count(file_path)::DOUBLE / count(*) * 100 * 10, 0) / 10 AS Percent_Complete
FROM m GROUP BY playlist_name"""

PLAYLIST_STATS = f"{BASE} {STATS} ORDER BY Percent_Complete DESC, playlist_name"

PLAYLIST_STATS_PREVIEW = f"""{BASE}
SELECT row_number() OVER (ORDER BY Percent_Complete DESC, playlist_name) AS rank, *
FROM ({STATS}) ORDER BY rank LIMIT 5"""

COVERAGE_SUMMARY = f"""{BASE}
SELECT (SELECT count(DISTINCT playlist_name) FROM m) AS Playlists,
       (SELECT count(*) FROM m) AS Tracks,
       (SELECT count(file_path) FROM m) AS Matched,
       (SELECT count(*) - count(file_path) FROM m) AS Missing,
       (SELECT count(*) FROM idx) AS Library_Tracks,
       (SELECT count(*) FROM (SELECT DISTINCT artist_canonical, title_canonical FROM m WHERE file_path IS NULL))
         AS Unique_Missing,
       (SELECT count(*) FROM ({ORPHANS})) AS Orphans"""

UNIQUE_MISSING = f"""{BASE}
SELECT count(*) AS Unique_Missing FROM (SELECT DISTINCT artist_canonical, title_canonical FROM m WHERE file_path IS NULL)"""

OWNERS = f"""
owners AS (
  SELECT {playlist_file('playlist_name')} AS playlist_file, list_sort(list(playlist_name)) AS names,
         max(playlist_name) AS kept_name, count(*) AS n
  FROM (SELECT DISTINCT playlist_name FROM {{src}}) GROUP BY 1
)"""


def owners(src: str) -> str:
    return OWNERS.replace("{src}", src)


EXPORT_LOG = f"""{BASE}
SELECT playlist_name, 'Playlists/' || {playlist_file('playlist_name')} AS playlist_file,
       count(file_path) AS tracks_written, count(*) - count(file_path) AS tracks_skipped
FROM m GROUP BY playlist_name ORDER BY playlist_name, playlist_file"""

SAFE_NAME_COLLISIONS = f"""WITH {ENTRY_CTES},{owners('ent')}
SELECT playlist_file, names, kept_name, n FROM owners WHERE n >= 2"""

M3U8_LINES = f"""{BASE},{owners('m')},
rows AS (
  SELECT o.playlist_file, m.*,
         row_number() OVER (PARTITION BY o.playlist_file
                            ORDER BY m.position ASC NULLS LAST, m.source_file, m.row_ord, m.file_path) AS k
  FROM m JOIN owners o ON m.playlist_name = o.kept_name WHERE m.file_path IS NOT NULL
)
SELECT playlist_file, 1::BIGINT AS line_no, '#EXTM3U' AS line FROM owners
UNION ALL
SELECT playlist_file, 2 * k,
       '#EXTINF:' || coalesce(CAST(round_even(coalesce(duration_ms, duration_ms_local) / 1000.0, 0) AS BIGINT), -1)
       || ',' || coalesce(nullif(primary_artist, ''), nullif(artist_names, ''), 'Unknown Artist')
       || ' - ' || coalesce(nullif(track_name, ''), 'Unknown Title')
FROM rows
UNION ALL
SELECT playlist_file, 2 * k + 1,
       '../Music/' || regexp_replace(regexp_replace(replace(file_path, '\\', '/'), '^/+', ''), '^(?i)music/', '')
FROM rows"""

DEVICE_COPY_LIST = f"""{BASE},{owners('m')}
SELECT m.file_path, any_value(f.size_bytes) AS size_bytes, count(DISTINCT o.playlist_file) AS playlists,
       '../Music/' || regexp_replace(regexp_replace(replace(m.file_path, '\\', '/'), '^/+', ''), '^(?i)music/', '')
         AS device_path
FROM m JOIN owners o ON m.playlist_name = o.kept_name LEFT JOIN library_files f ON f.file_path = m.file_path
WHERE m.file_path IS NOT NULL GROUP BY m.file_path"""

PLAYLIST_CATALOG = f"""
SELECT staging_folder, arg_max(playlist_name, file_name) AS playlist_name FROM (
  SELECT file_name, {pname('file_name')} AS playlist_name, {safe(pname('file_name'), "'Playlist'")} AS staging_folder
  FROM playlist_exports WHERE file_name LIKE '%.csv'
) GROUP BY staging_folder"""

PLAYLIST_HEADER_CHECK = """
SELECT e.file_name,
       len(list_filter(['Track Name', 'Artist Name(s)', 'Album Name', 'Duration (ms)'],
                       lambda c: header IS NULL OR NOT list_contains(header, c))) = 0 AS valid,
       list_filter(['Track Name', 'Artist Name(s)', 'Album Name', 'Duration (ms)'],
                   lambda c: header IS NULL OR NOT list_contains(header, c)) AS missing_columns,
       coalesce(list_contains(header, 'Position'), FALSE) AS has_position,
       coalesce(starts_with(header[1], chr(65279)), FALSE) AS bom,
       (SELECT count(*) FROM playlist_rows r WHERE r.source_file = e.file_name) AS rows
FROM playlist_exports e WHERE e.file_name LIKE '%.csv'"""

EMPTY_KEY_ENTRIES = f"""WITH {ENTRY_CTES}
SELECT source_file, row_ord, track_name, artist_names, artist_canonical = '' AS empty_artist,
       title_canonical = '' AS empty_title
FROM ent WHERE artist_canonical = '' OR title_canonical = ''"""

UNREADABLE_FILES = f"""
SELECT file_path, read_error, length_s, size_bytes,
       CASE WHEN read_error IS NOT NULL THEN 'read_error' ELSE 'no_length' END AS problem
FROM library_files
WHERE {suffix('file_path')} IN ({AUDIO}) AND (read_error IS NOT NULL OR length_s IS NULL OR length_s = 0)"""

UNTAGGED_FILES = f"""
SELECT file_path, a IS NULL AS missing_artist, t IS NULL AS missing_title, al IS NULL AS missing_album,
       coalesce(a, {parent('file_path')}) AS artist_raw, coalesce(t, {stem('file_path')}) AS title_raw
FROM (
  SELECT file_path, nullif(coalesce({tag('TPE1')}, {tag('artist')}), '') AS a,
         nullif(coalesce({tag('TIT2')}, {tag('title')}), '') AS t,
         nullif(coalesce({tag('TALB')}, {tag('album')}), '') AS al
  FROM library_files WHERE {suffix('file_path')} IN ({AUDIO}) AND read_error IS NULL
) WHERE a IS NULL OR t IS NULL OR al IS NULL"""

LIBRARY_PROFILE = f"""
SELECT {suffix('file_path')} AS suffix, count(*) AS files, sum(size_bytes) AS bytes,
       coalesce(sum(length_s / 3600), 0) AS audio_hours, count(read_error) AS unreadable,
       {suffix('file_path')} IN ({AUDIO}) AS audio
FROM library_files GROUP BY 1"""

LIBRARY_DUPLICATES = f"""WITH {index_ctes()}
SELECT artist_canonical, title_canonical, count(*) AS files, list_sort(list(file_path)) AS paths,
       min(duration_ms) AS min_duration_ms, max(duration_ms) AS max_duration_ms
FROM idx GROUP BY 1, 2 HAVING count(*) >= 2"""

PLAYLIST_DUPLICATES = f"""WITH {ENTRY_CTES}
SELECT source_file, artist_canonical, title_canonical, any_value(playlist_name) AS playlist_name,
       count(*) AS occurrences, list_sort(list(row_ord)) AS row_ords, count(DISTINCT track_uri) AS distinct_uris
FROM ent GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

KEY_VARIANTS = f"""WITH {index_ctes()},{ENTRY_CTES},
sp AS (
  SELECT artist_canonical, title_canonical, primary_artist AS a, track_name AS t, 1 AS src FROM ent
  UNION ALL
  SELECT artist_canonical, title_canonical, artist_raw, title_raw, 2 FROM idx
)
SELECT artist_canonical, title_canonical,
       count(DISTINCT (a, t)) FILTER (WHERE src = 1) AS playlist_spellings,
       count(DISTINCT (a, t)) FILTER (WHERE src = 2) AS library_spellings,
       count(DISTINCT (a, t)) AS spellings,
       min(coalesce(a, '') || ' - ' || coalesce(t, '')) AS example
FROM sp GROUP BY 1, 2 HAVING count(DISTINCT (a, t)) >= 2"""

MISSING_ALBUMS = f"""{BASE}
SELECT artist_canonical, album_canonical, count(DISTINCT title_canonical) AS missing_tracks,
       count(*) AS missing_rows, count(DISTINCT playlist_name) AS playlists
FROM (SELECT *, {canon('album_name')} AS album_canonical FROM m WHERE file_path IS NULL)
WHERE album_canonical <> '' GROUP BY 1, 2 ORDER BY missing_tracks DESC, artist_canonical, album_canonical"""

TOP_ARTISTS = f"""{BASE},
e AS (
  SELECT artist_canonical, title_canonical, playlist_name, source_file, row_ord, bool_or(file_path IS NOT NULL) AS hit
  FROM m WHERE artist_canonical <> '' GROUP BY ALL
),
g AS (
  SELECT artist_canonical, count(*) AS entries, count(DISTINCT title_canonical) AS tracks,
         count(DISTINCT playlist_name) AS playlists, count(*) FILTER (WHERE hit) AS matched_entries
  FROM e GROUP BY 1
)
SELECT row_number() OVER (ORDER BY entries DESC, artist_canonical) AS rank, * FROM g ORDER BY rank LIMIT 50"""

TOP_TRACKS = f"""{BASE},
e AS (
  SELECT artist_canonical, title_canonical, playlist_name, source_file, row_ord, bool_or(file_path IS NOT NULL) AS hit
  FROM m WHERE artist_canonical <> '' AND title_canonical <> '' GROUP BY ALL
),
g AS (
  SELECT artist_canonical, title_canonical, count(DISTINCT playlist_name) AS playlists, count(*) AS entries,
         bool_or(hit) AS owned
  FROM e GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY playlists DESC, entries DESC, artist_canonical, title_canonical) AS rank, *
FROM g ORDER BY rank LIMIT 100"""

FILE_REFERENCES = f"""{BASE}
SELECT i.file_path,
       (SELECT count(*) FROM m WHERE m.file_path = i.file_path) AS matched_rows,
       (SELECT count(DISTINCT playlist_name) FROM m WHERE m.file_path = i.file_path) AS playlists,
       (SELECT count(*) FROM ent e WHERE e.artist_canonical = i.artist_canonical
          AND e.title_canonical = i.title_canonical) AS key_entries
FROM idx i"""

REFERENCED = """
ref AS (
  SELECT i.*, EXISTS (SELECT 1 FROM ent e WHERE e.artist_canonical = i.artist_canonical
                      AND e.title_canonical = i.title_canonical) AS referenced
  FROM idx i
)"""

LIBRARY_COVERAGE_BY_ARTIST = f"""WITH {index_ctes()},{ENTRY_CTES},{REFERENCED}
SELECT artist_canonical, count(*) AS files, count(*) FILTER (WHERE referenced) AS referenced_files,
       count(*) FILTER (WHERE NOT referenced) AS orphan_files,
       100.0 * count(*) FILTER (WHERE referenced) / count(*) AS percent_referenced
FROM ref GROUP BY 1"""

ORPHAN_ALBUMS = f"""WITH {index_ctes()},{ENTRY_CTES},{REFERENCED}
SELECT {folder('file_path')} AS folder, count(*) AS files, count(*) FILTER (WHERE NOT referenced) AS orphan_files,
       count(*) FILTER (WHERE NOT referenced) = count(*) AS fully_orphaned
FROM ref GROUP BY 1 ORDER BY orphan_files DESC, folder"""

PLAYLIST_MISSING_TRACKS = f"""{BASE}
SELECT playlist_name, artist_canonical, title_canonical,
       first(primary_artist ORDER BY source_file, row_ord) AS Artist,
       first(track_name ORDER BY source_file, row_ord) AS Title,
       count(*) AS rows, first(row_ord ORDER BY source_file, row_ord) AS first_row_ord
FROM m WHERE file_path IS NULL GROUP BY 1, 2, 3"""

DURATION_MISMATCHES = f"""WITH {index_ctes()},{ENTRY_CTES}
SELECT e.source_file, e.row_ord, e.playlist_name, e.track_name, e.primary_artist, i.file_path,
       e.duration_ms, i.duration_ms AS duration_ms_local, e.duration_ms - i.duration_ms AS diff_ms
FROM ent e JOIN idx i ON e.artist_canonical = i.artist_canonical AND e.title_canonical = i.title_canonical
WHERE abs(e.duration_ms - i.duration_ms) > 3000"""

MATCH_CONFIDENCE = f"""WITH {index_ctes()},{ENTRY_CTES},
c AS (
  SELECT e.source_file, e.row_ord, i.file_path, abs(e.duration_ms - i.duration_ms) AS gap,
         row_number() OVER (PARTITION BY e.source_file, e.row_ord
                            ORDER BY abs(e.duration_ms - i.duration_ms) ASC NULLS LAST, i.file_path) AS rn,
         count(i.file_path) OVER (PARTITION BY e.source_file, e.row_ord) AS candidates
  FROM ent e LEFT JOIN idx i ON e.artist_canonical = i.artist_canonical AND e.title_canonical = i.title_canonical
)
SELECT source_file, row_ord, file_path AS best_file,
       CASE WHEN candidates = 0 THEN 'none' WHEN gap IS NULL THEN 'duration_unknown'
            WHEN gap <= 3000 THEN 'within_tolerance' ELSE 'duration_mismatch' END AS match_class,
       gap AS gap_ms, candidates
FROM c WHERE rn = 1"""

TOLERANCE_SWEEP = f"""WITH {index_ctes()},{ENTRY_CTES},
tol AS (SELECT unnest([0, 1000, 2000, 3000, 5000, 10000, NULL]) AS tolerance_ms),
c AS (
  SELECT t.tolerance_ms, e.source_file, e.row_ord, e.artist_canonical, e.title_canonical,
         CASE WHEN t.tolerance_ms IS NOT NULL AND e.duration_ms IS NOT NULL AND i.duration_ms IS NOT NULL
                   AND abs(e.duration_ms - i.duration_ms) > t.tolerance_ms THEN NULL ELSE i.file_path END AS fp
  FROM tol t CROSS JOIN ent e
  LEFT JOIN idx i ON e.artist_canonical = i.artist_canonical AND e.title_canonical = i.title_canonical
)
SELECT tolerance_ms::BIGINT AS tolerance_ms, count(*) AS rows, count(fp) AS matched_rows,
       count(*) - count(fp) AS missing_rows,
       count(DISTINCT CASE WHEN fp IS NULL THEN (artist_canonical, title_canonical) END) AS unique_missing,
       count(DISTINCT CASE WHEN fp IS NOT NULL THEN (source_file, row_ord) END) AS entries_matched
FROM c GROUP BY tolerance_ms"""

TOP_SONGS_NEW_ENTRIES = f"""WITH {ENTRY_CTES},
t AS (
  SELECT CAST(regexp_extract(source_file, '([0-9]{{4}})\\.csv$', 1) AS INTEGER) AS year, *
  FROM ent WHERE is_top_songs
),
k AS (
  SELECT year, artist_canonical, title_canonical, first(track_name ORDER BY row_ord) AS first_title
  FROM t WHERE NOT (artist_canonical = '' AND title_canonical = '') GROUP BY 1, 2, 3
)
SELECT * FROM k
WHERE EXISTS (SELECT 1 FROM t WHERE t.year = k.year - 1)
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.year = k.year - 1 AND t.artist_canonical = k.artist_canonical
                  AND t.title_canonical = k.title_canonical)"""

POSITION_ORDER_CONFLICTS = f"""WITH {ENTRY_CTES},
p AS (
  SELECT source_file, row_ord, position,
         row_number() OVER (PARTITION BY source_file ORDER BY row_ord) AS r_file,
         row_number() OVER (PARTITION BY source_file ORDER BY position, row_ord) AS r_pos,
         count(*) OVER (PARTITION BY source_file, position) AS same_pos
  FROM ent WHERE position IS NOT NULL
)
SELECT source_file, count(*) AS with_position,
       (SELECT count(*) FROM ent e WHERE e.source_file = p.source_file) - count(*) AS without_position,
       count(*) FILTER (WHERE same_pos > 1) AS duplicate_positions,
       count(*) FILTER (WHERE r_file <> r_pos) AS out_of_order
FROM p GROUP BY source_file"""

PLAYLIST_SIMILARITY = f"""WITH {ENTRY_CTES},
s AS (SELECT DISTINCT playlist_name, artist_canonical, title_canonical FROM ent
      WHERE artist_canonical <> '' AND title_canonical <> ''),
n AS (SELECT playlist_name, count(*) AS size FROM s GROUP BY 1),
sh AS (
  SELECT a.playlist_name AS playlist_a, b.playlist_name AS playlist_b, count(*) AS shared
  FROM s a JOIN s b ON a.artist_canonical = b.artist_canonical AND a.title_canonical = b.title_canonical
   AND a.playlist_name < b.playlist_name
  GROUP BY 1, 2
)
SELECT playlist_a, playlist_b, shared, na.size + nb.size - shared AS union_size,
       shared / (na.size + nb.size - shared) AS jaccard
FROM sh JOIN n na ON na.playlist_name = playlist_a JOIN n nb ON nb.playlist_name = playlist_b
WHERE shared / (na.size + nb.size - shared) >= 0.5"""

LIBRARY_CHANGES_CLEAN = "SELECT DISTINCT * FROM library_changes"

LIBRARY_INDEX_UPSERT = f"WITH {merged_cte()}, {index_ctes('merged')} SELECT * FROM idx"

LIBRARY_INDEX_ASOF = (f"WITH {merged_cte(chr(10) + '      AND observed_at <= TIMESTAMPTZ ' + chr(39) + '2026-12-24 00:00:00+00' + chr(39))}, "
                      f"{index_ctes('merged')} SELECT * FROM idx")

REINDEX_CANDIDATES = """
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY observed_at DESC, change_id DESC) AS rn
    FROM library_changes WHERE kind IN ('upsert', 'delete')
  ) WHERE rn = 1
)
SELECT ev.file_path,
       CASE WHEN f.file_path IS NULL THEN 'add' WHEN ev.kind = 'delete' THEN 'remove' ELSE 'rescan' END AS action,
       CASE WHEN ev.kind = 'upsert' THEN ev.size_bytes END AS size_bytes,
       CASE WHEN ev.kind = 'upsert' THEN ev.modified_at END AS modified_at
FROM ev LEFT JOIN library_files f ON f.file_path = ev.file_path
WHERE (f.file_path IS NULL AND ev.kind = 'upsert') OR (f.file_path IS NOT NULL AND ev.kind = 'delete')
   OR (f.file_path IS NOT NULL AND ev.kind = 'upsert'
       AND (ev.size_bytes IS DISTINCT FROM f.size_bytes OR ev.modified_at IS DISTINCT FROM f.modified_at))"""

CHANGE_FEED_LATENESS = """
WITH d AS (
  SELECT change_id, any_value(observed_at) AS observed_at, any_value(kind) AS kind, count(*) - 1 AS redelivered
  FROM library_changes GROUP BY change_id
),
p AS (
  SELECT *, max(observed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM d
)
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE kind = 'upsert') AS upserts, count(*) FILTER (WHERE kind = 'delete') AS deletes,
       count(*) FILTER (WHERE prev_max > observed_at) AS late, sum(redelivered) AS redeliveries,
       coalesce(max(CAST(floor(epoch_us(prev_max) / 1e6 - epoch_us(observed_at) / 1e6) AS BIGINT))
                FILTER (WHERE prev_max > observed_at), 0) AS max_delay_s
FROM p GROUP BY 1"""

ORPHANED_TRACKS_AFTER_CHANGES = (
    f"WITH {merged_cte()}, {index_ctes('merged')},{ENTRY_CTES} "
    f"SELECT artist_raw AS Artist, title_raw AS Title, album_raw AS Album, duration_ms AS Duration_ms, file_path "
    f"FROM ({ORPHANS}) ORDER BY artist_canonical, title_canonical, file_path")

SHOPPING_LIST_AFTER_CHANGES = (
    f"WITH {merged_cte()}, {index_ctes('merged')},{ENTRY_CTES},{matched_cte()} "
    f"SELECT {SHOPPING_COLUMNS} FROM ({shopping()}) ORDER BY {SHOPPING_ORDER}")

def _index_as(files: str, name: str) -> str:
    """index_ctes over `files`, with CTE names ending in `name`."""
    return (index_ctes(files).replace("lib_tags", f"lib_tags_{name}").replace("idx0", f"idx0_{name}")
            .replace("idx AS", f"idx_{name} AS"))


INDEX_DIFF = f"""WITH {merged_cte()}, {_index_as('library_files', 'a')}, {_index_as('merged', 'b')}
SELECT coalesce(a.file_path, b.file_path) AS file_path,
       CASE WHEN a.file_path IS NULL THEN 'added' WHEN b.file_path IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.artist_canonical AS old_artist_canonical, a.title_canonical AS old_title_canonical,
       a.duration_ms AS old_duration_ms, b.artist_canonical AS new_artist_canonical,
       b.title_canonical AS new_title_canonical, b.duration_ms AS new_duration_ms
FROM idx_a a FULL JOIN idx_b b ON a.file_path = b.file_path
WHERE a.file_path IS NULL OR b.file_path IS NULL
   OR (a.artist_raw, a.title_raw, a.album_raw, a.artist_canonical, a.title_canonical, a.duration_ms)
      IS DISTINCT FROM (b.artist_raw, b.title_raw, b.album_raw, b.artist_canonical, b.title_canonical, b.duration_ms)"""

SHOPPING_LIST_CHANGES = f"""WITH {merged_cte()}, {_index_as('library_files', 'a')}, {_index_as('merged', 'b')},
{ENTRY_CTES},{matched_cte(index='idx_a', label='ma')},{matched_cte(index='idx_b', label='mb')},
sa AS ({shopping('ma')}), sb AS ({shopping('mb')})
SELECT coalesce(sa.artist_canonical, sb.artist_canonical) AS artist_canonical,
       coalesce(sa.title_canonical, sb.title_canonical) AS title_canonical,
       CASE WHEN sb.artist_canonical IS NULL THEN 'acquired' ELSE 'new_missing' END AS status,
       coalesce(sa.Artist, sb.Artist) AS Artist, CASE WHEN sb.artist_canonical IS NULL THEN sa.Title ELSE sb.Title END AS Title
FROM sa FULL JOIN sb ON sa.artist_canonical = sb.artist_canonical AND sa.title_canonical = sb.title_canonical
WHERE sa.artist_canonical IS NULL OR sb.artist_canonical IS NULL"""

STALE_PLAYLIST_LINKS = f"""{BASE},{owners('m')},{merged_cte()}
SELECT o.playlist_file, m.file_path, count(*) AS rows
FROM m JOIN owners o ON m.playlist_name = o.kept_name
WHERE m.file_path IS NOT NULL AND m.file_path NOT IN (SELECT file_path FROM merged)
GROUP BY 1, 2"""

RESOLVED = f"""
st AS (
  SELECT source, read_error, string_split(source, '/') AS segs, {stem('source')} AS stem, {suffix('source')} AS sfx,
         nullif({strip(f"coalesce({tag('TPE1')}, {tag('artist')})")}, '') AS artist_tag,
         nullif({strip(f"coalesce({tag('TALB')}, {tag('album')})")}, '') AS album_tag,
         nullif({strip(f"coalesce({tag('TIT2')}, {tag('title')})")}, '') AS title_tag
  FROM staged_files WHERE {suffix('source')} IN ({INGEST})
),
rs AS (
  SELECT *, CASE WHEN segs[1] = 'To Playlist' THEN segs[2:] ELSE segs END AS rel FROM st
),
res AS (
  SELECT source, read_error, stem, sfx, artist_tag, album_tag, title_tag,
         coalesce(artist_tag, nullif(rel[1], '')) AS artist, coalesce(album_tag, nullif(rel[2], '')) AS album,
         coalesce(title_tag, stem) AS title
  FROM rs
),
dest AS (
  SELECT *, CASE WHEN album IS NOT NULL THEN {safe('artist', "'Unknown Artist'")} || '/' ||
                 {safe('album', "'Unknown Album'")} END AS folder,
         CASE WHEN album IS NOT NULL THEN {safe('artist', "'Unknown Artist'")} || '/' || {safe('album', "'Unknown Album'")}
                 || '/' || {safe('title', 'stem')} || '.' || sfx END AS destination
  FROM res
)"""

STAGED_RESOLUTION = f"""WITH {RESOLVED}
SELECT source, artist, album, title, destination, artist_tag IS NULL AS from_path_artist,
       album_tag IS NULL AS from_path_album, title_tag IS NULL AS from_stem_title
FROM dest WHERE read_error IS NULL"""

INGEST_COLLISIONS = f"""WITH {RESOLVED}
SELECT d.source, d.destination,
       EXISTS (SELECT 1 FROM library_files f WHERE f.file_path = d.destination) AS exists,
       (SELECT min(f.file_path) FROM library_files f WHERE {folder('f.file_path')} = d.folder
          AND {canon(stem('f.file_path'))} = {canon('d.title')}) AS duplicate_of
FROM dest d WHERE d.read_error IS NULL AND d.destination IS NOT NULL"""

REFERENCE_SQL = {
    "index_diff": INDEX_DIFF,
    "shopping_list_changes": SHOPPING_LIST_CHANGES,
    "stale_playlist_links": STALE_PLAYLIST_LINKS,
    "staged_resolution": STAGED_RESOLUTION,
    "ingest_collisions": INGEST_COLLISIONS,
    "device_playlist_export": EXPORT_LOG,
    "library_index_build": LIBRARY_INDEX_BUILD,
    "playlist_entries_load": PLAYLIST_ENTRIES_LOAD,
    "track_matching": TRACK_MATCHING,
    "shopping_list": SHOPPING_LIST,
    "shopping_list_any_duration": SHOPPING_LIST_ANY_DURATION,
    "shopping_list_preview": SHOPPING_LIST_PREVIEW,
    "orphaned_tracks": ORPHANED_TRACKS,
    "playlist_stats": PLAYLIST_STATS,
    "playlist_stats_preview": PLAYLIST_STATS_PREVIEW,
    "coverage_summary": COVERAGE_SUMMARY,
    "unique_missing": UNIQUE_MISSING,
    "export_log": EXPORT_LOG,
    "safe_name_collisions": SAFE_NAME_COLLISIONS,
    "m3u8_lines": M3U8_LINES,
    "device_copy_list": DEVICE_COPY_LIST,
    "playlist_catalog": PLAYLIST_CATALOG,
    "playlist_header_check": PLAYLIST_HEADER_CHECK,
    "empty_key_entries": EMPTY_KEY_ENTRIES,
    "unreadable_files": UNREADABLE_FILES,
    "untagged_files": UNTAGGED_FILES,
    "library_profile": LIBRARY_PROFILE,
    "library_duplicates": LIBRARY_DUPLICATES,
    "playlist_duplicates": PLAYLIST_DUPLICATES,
    "key_variants": KEY_VARIANTS,
    "missing_albums": MISSING_ALBUMS,
    "top_artists": TOP_ARTISTS,
    "top_tracks": TOP_TRACKS,
    "file_references": FILE_REFERENCES,
    "library_coverage_by_artist": LIBRARY_COVERAGE_BY_ARTIST,
    "orphan_albums": ORPHAN_ALBUMS,
    "playlist_missing_tracks": PLAYLIST_MISSING_TRACKS,
    "duration_mismatches": DURATION_MISMATCHES,
    "match_confidence": MATCH_CONFIDENCE,
    "tolerance_sweep": TOLERANCE_SWEEP,
    "top_songs_new_entries": TOP_SONGS_NEW_ENTRIES,
    "position_order_conflicts": POSITION_ORDER_CONFLICTS,
    "playlist_similarity": PLAYLIST_SIMILARITY,
    "library_changes_clean": LIBRARY_CHANGES_CLEAN,
    "library_index_upsert": LIBRARY_INDEX_UPSERT,
    "library_index_asof": LIBRARY_INDEX_ASOF,
    "reindex_candidates": REINDEX_CANDIDATES,
    "change_feed_lateness": CHANGE_FEED_LATENESS,
    "orphaned_tracks_after_changes": ORPHANED_TRACKS_AFTER_CHANGES,
    "shopping_list_after_changes": SHOPPING_LIST_AFTER_CHANGES,
}
