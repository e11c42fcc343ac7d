"""Reports without reference SQL, checked against plain-Python brute force."""

import collections
import itertools

import duckdb
import pytest

from tests.conftest import data_dir
from tests.pyref import UnionFind, canon, levenshtein, playlist_name, safe, stem, suffix, tag
from tunestack.operators import matching
from tunestack.plans import jobs

SCALES = ["sf0.001", "odd"]


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def sequential_plan(folder):
    """The ingest plan decided one file at a time, in source order."""
    con = duckdb.connect()
    staged = con.execute(f"select source, tags, read_error from '{folder}/staged_files.parquet'").fetchall()
    lib = [r[0] for r in con.execute(f"select file_path from '{folder}/library_files.parquet'").fetchall()]
    exports = [r[0] for r in con.execute(f"select file_name from '{folder}/playlist_exports.parquet'").fetchall()]
    catalog = {}
    for f in sorted(e for e in exports if e.endswith(".csv")):
        catalog[safe(playlist_name(f), "Playlist")] = playlist_name(f)
    taken = set(lib)
    in_folder = collections.defaultdict(list)
    for p in lib:
        in_folder[p.rsplit("/", 1)[0] if "/" in p else ""].append(p)
    plan = {}
    for source, tags, err in sorted(staged, key=lambda r: r[0].split("/")):
        name = source.rsplit("/", 1)[-1]
        if suffix(name) not in ("mp3", "flac", "m4a", "aac", "ogg", "wav"):
            continue
        segs = source.split("/")
        target = catalog.get(segs[1]) if segs[0] == "To Playlist" and len(segs) >= 3 else None
        if err == "FILE_NOT_FOUND":
            plan[source] = ("skipped_missing_source", None, "File disappeared before processing.")
            continue
        if err is not None:
            plan[source] = ("error_read", target, err)
            continue

        def value(a, b):
            v = tag(tags, a) if tag(tags, a) is not None else tag(tags, b)
            return (v.strip() or None) if v is not None else None

        artist, album, title = value("TPE1", "artist"), value("TALB", "album"), value("TIT2", "title")
        rel = segs[1:] if segs[0] == "To Playlist" else segs
        artist = artist or (rel[0] or None)
        album = album or (rel[1] if len(rel) > 1 and rel[1] else None)
        title = title or stem(name)
        if album is None:
            plan[source] = ("skipped_unknown_album", target, "Missing album tag after fallbacks.")
            continue
        d = safe(artist, "Unknown Artist") + "/" + safe(album, "Unknown Album")
        dest = d + "/" + safe(title, stem(name)) + "." + suffix(name)
        similar = sorted(p for p in in_folder[d] if canon(stem(p.rsplit("/", 1)[-1])) == canon(title))
        if dest in taken:
            plan[source] = ("skipped_exists", target, "Destination already exists: " + dest)
        elif similar:
            plan[source] = ("skipped_duplicate_title", target, "Similar track already present: " + similar[0])
        else:
            plan[source] = ("moved", target, None)
            taken.add(dest)
            in_folder[d].append(dest)
    return plan


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_plan_equals_sequential_decisions(spark, scale):
    folder = data_dir(scale)
    expected = sequential_plan(folder)
    got = {r.source: (r.status, r.playlist_target, r.reason) for r in jobs.ingest_plan(spark, folder).collect()}
    assert got == expected
    moved = [r.destination for r in jobs.ingest_plan(spark, folder).collect() if r.status == "moved"]
    assert len(moved) == len(set(moved))


@pytest.fixture(scope="module")
def tables(spark):
    out = {}
    for scale in SCALES:
        folder = data_dir(scale)
        out[scale] = (jobs.entries_of(spark, folder).collect(), jobs.index_of(spark, folder).collect(),
                      jobs.matched_of(spark, folder).collect())
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_near_duplicate_file_clusters(spark, tables, scale):
    _, index, _ = tables[scale]
    uf = UnionFind()
    rows = [(r.file_path, r.artist_canonical, r.title_canonical) for r in index
            if r.artist_canonical and r.title_canonical]
    by_artist = collections.defaultdict(list)
    for fp, a, t in rows:
        by_artist[a].append((fp, t))
        uf.find(fp)
    for files in by_artist.values():
        for (f1, t1), (f2, t2) in itertools.combinations(files, 2):
            if t1 == t2 or (abs(len(t1) - len(t2)) <= 1 and levenshtein(t1, t2) <= 1):
                uf.union(f1, f2)
    comp = collections.defaultdict(list)
    for fp, _, _ in rows:
        comp[uf.find(fp)].append(fp)
    expected = [(fp, min(c), len(c)) for c in comp.values() if len(c) >= 2 for fp in c]
    assert sorted_rows(jobs.near_duplicate_file_clusters(spark, data_dir(scale)).collect()) == sorted_rows(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_fuzzy_candidates(spark, tables, scale):
    _, index, matched = tables[scale]
    missing = {(r.artist_canonical, r.title_canonical) for r in matched
               if r.file_path is None and r.artist_canonical and r.title_canonical}
    files = collections.Counter((r.artist_canonical, r.title_canonical) for r in index
                                if r.artist_canonical and r.title_canonical)
    titles = collections.defaultdict(set)
    for a, t in files:
        titles[a].add(t)
    expected = []
    for a, t in missing:
        for c in titles.get(a, ()):
            if c != t and abs(len(c) - len(t)) <= 2 and 1 <= levenshtein(t, c) <= 2:
                expected.append((a, t, c, levenshtein(t, c), files[(a, c)]))
    assert sorted_rows(jobs.fuzzy_candidates(spark, data_dir(scale)).collect()) == sorted_rows(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_artist_credit_components(spark, tables, scale):
    entries, _, _ = tables[scale]
    uf, count = UnionFind(), collections.Counter()
    for r in entries:
        credits = sorted({canon(x) for x in (r.artist_names.split(";") if r.artist_names is not None else [])} - {""})
        for c in credits:
            count[c] += 1
            uf.find(c)
        for c in credits[1:]:
            uf.union(c, credits[0])
    comp = collections.defaultdict(list)
    for c in count:
        comp[uf.find(c)].append(c)
    expected = [(c, min(v), len(v), count[c]) for v in comp.values() for c in v]
    assert sorted_rows(jobs.artist_credit_components(spark, data_dir(scale)).collect()) == sorted_rows(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_track_entities(spark, tables, scale):
    entries, index, _ = tables[scale]
    uf, owned_keys, nodes = UnionFind(), set(), []
    for r in index:
        if r.artist_canonical and r.title_canonical:
            k = ("k", r.artist_canonical, r.title_canonical)
            uf.find(k)
            owned_keys.add(k)
    for r in entries:
        k = ("k", r.artist_canonical, r.title_canonical) if r.artist_canonical and r.title_canonical else None
        u = ("u", r.track_uri) if r.track_uri is not None else None
        for x in (k, u):
            if x:
                uf.find(x)
        if k and u:
            uf.union(k, u)
        if k or u:
            nodes.append((r.source_file, r.row_ord, k or u))
    comp = collections.defaultdict(list)
    for x in list(uf.parent):
        comp[uf.find(x)].append(x)
    info = {}
    for root, members in comp.items():
        keys = sorted(x for x in members if x[0] == "k")
        info[root] = (keys[0][1] if keys else None, keys[0][2] if keys else None, len(keys),
                      any(x in owned_keys for x in keys))
    expected = [(sf, ro) + info[uf.find(n)] for sf, ro, n in nodes]
    assert sorted_rows(jobs.track_entities(spark, data_dir(scale)).collect()) == sorted_rows(expected)


def exact_pairs(entries):
    sets = collections.defaultdict(set)
    for r in entries:
        if r.artist_canonical and r.title_canonical:
            sets[r.playlist_name].add((r.artist_canonical, r.title_canonical))
    pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        pairs[(a, b)] = (shared, union, shared / union)
    return pairs


@pytest.mark.parametrize("scale", SCALES)
def test_playlist_similarity_approx_within_bounds(spark, tables, scale):
    truth = exact_pairs(tables[scale][0])
    got = {(r.playlist_a, r.playlist_b): r for r in jobs.playlist_similarity_approx(spark, data_dir(scale)).collect()}
    for pair, (shared, union, j) in truth.items():
        if j >= 0.6:
            assert pair in got
        if j < 0.4:
            assert pair not in got
    for pair, r in got.items():
        shared, union, j = truth[pair]
        assert abs(r.jaccard - j) <= 0.05
        assert abs(r.shared - shared) <= 0.1 * shared and abs(r.union_size - union) <= 0.1 * union


@pytest.mark.parametrize("scale", SCALES)
def test_sketch_estimates_within_bounds(spark, tables, scale):
    entries, index, matched = tables[scale]
    folder = data_dir(scale)
    exact = len({(r.artist_canonical, r.title_canonical) for r in matched if r.file_path is None})
    est = jobs.unique_missing_approx(spark, folder).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    per = collections.defaultdict(set)
    n = collections.Counter()
    for r in entries:
        per[r.playlist_name].add((r.artist_canonical, r.title_canonical))
        n[r.playlist_name] += 1
    for r in jobs.playlist_distinct_tracks_approx(spark, folder).collect():
        assert abs(r.distinct_tracks_estimate - len(per[r.playlist_name])) <= 0.05 * len(per[r.playlist_name])
        assert r.entries == n[r.playlist_name]
    gaps = sorted(abs(r.duration_ms - r.duration_ms_local) for r in
                  matching.key_pairs(jobs.entries_of(spark, folder), jobs.index_of(spark, folder)).collect())
    for r in jobs.duration_gap_quantiles(spark, folder).collect():
        lo = gaps[max(0, int((r.q - 0.01) * len(gaps)) - 1)]
        hi = gaps[min(len(gaps) - 1, int((r.q + 0.01) * len(gaps)))]
        assert lo <= r.gap_ms <= hi and r.pairs == len(gaps)


@pytest.mark.parametrize("scale", SCALES)
def test_best_match_lines_list_each_entry_once(spark, tables, scale):
    entries, index, _ = tables[scale]
    folder = data_dir(scale)
    lines = jobs.best_match_m3u8_lines(spark, folder).collect()
    conf = {(r.source_file, r.row_ord): r for r in jobs.match_confidence(spark, folder).collect()}
    dropped = {n for r in jobs.safe_name_collisions(spark, folder).collect() for n in r.names if n != r.kept_name}
    name_of = {(r.source_file, r.row_ord): r.playlist_name for r in entries}
    linked = sum(1 for k, r in conf.items()
                 if r.match_class in ("within_tolerance", "duration_unknown") and name_of[k] not in dropped)
    extinf = [r for r in lines if r.line.startswith("#EXTINF:")]
    assert len(extinf) == linked
    by_file = collections.defaultdict(list)
    for r in lines:
        by_file[r.playlist_file].append(r.line_no)
    for nos in by_file.values():
        assert sorted(nos) == list(range(1, len(nos) + 1))


@pytest.mark.parametrize("threshold", [0.2, 0.35, 0.5, 0.8])
def test_exact_similarity_at_several_thresholds(spark, tables, threshold):
    from tunestack.operators import similarity
    truth = exact_pairs(tables["odd"][0])
    expected = sorted((a, b, s, u) for (a, b), (s, u, j) in truth.items() if j >= threshold)
    got = similarity.playlist_similarity(jobs.entries_of(spark, data_dir("odd")), threshold).collect()
    assert sorted((r.playlist_a, r.playlist_b, r.shared, r.union_size) for r in got) == expected
