"""Compare queries against plain Python reference implementations, independent of the SQL versions."""

import math
import re
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean, linear_regression, pstdev, pvariance

import numpy as np

from tallyplane.plans import catalogue, prices, reviews, vectors
from tests.helpers import all_finite, assert_same_rows, distance_matrix, read_rows


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def parse_listing_prices(data_dir):
    for row in read_rows(data_dir, "listing_lines"):
        fields = [None] * 12 + row["line"].strip("\t").split(",")
        if re.fullmatch("[0-9]+", fields[-7] or ""):
            yield row["line_id"], fields[-12], fields[-8], float(fields[-7])


def explode_artist_tags(data_dir):
    for row in read_rows(data_dir, "artists"):
        tags = (raw_tag.strip(" ") for raw_tag in (row["tags_lastfm"] or "").split(";"))
        yield from ((tag, row) for tag in tags if tag)


def count_tags_by_country(data_dir):
    groups = group_by_key(
        (row["country_lastfm"], tag) for tag, row in explode_artist_tags(data_dir)
    )
    return {country: Counter(tags) for country, tags in groups.items()}


def compute_band_hashes(data_dir, table_name):
    """Return the table's valid vectors and their hash bits, indexed by vector, band and plane."""
    rows = [row["features"] for row in read_rows(data_dir, table_name)]
    matrix = np.array([row for row in rows if all_finite(row, 32)])
    planes = [
        row
        for row in read_rows(data_dir, "hyperplanes")
        if row["plane_set"] == "banded"
    ]
    planes.sort(key=lambda plane: (plane["band"], plane["plane_id"]))
    terms = matrix[:, np.newaxis] * [plane["normal"] for plane in planes]
    return matrix, (terms.cumsum(axis=2)[..., -1] > 0).reshape(len(matrix), 8, 24)


def test_file_previews(spark, odd_dir):
    columns = ("line_id", "file_name", "line_no", "line")
    lines = sorted(
        tuple(row[column] for column in columns)
        for row in read_rows(odd_dir, "listing_lines")
    )
    expected = []
    for file_lines in group_by_key((line[1], line) for line in lines).values():
        expected += [("head", *line) for line in file_lines[:3]] + [
            ("tail", *line) for line in file_lines[-3:]
        ]
    assert_same_rows(prices.file_previews(spark, odd_dir), expected)


def test_price_rollup(spark, odd_dir):
    groups = group_by_key(
        (key, price)
        for _, district, room_type, price in parse_listing_prices(odd_dir)
        for key in [
            ("room", district, room_type),
            ("district", district, None),
            ("all", None, None),
        ]
    )
    expected = [
        (*key, len(values), fmean(values), pvariance(values))
        for key, values in groups.items()
    ]
    assert_same_rows(prices.price_rollup(spark, odd_dir), expected)


def test_price_outliers(spark, odd_dir):
    expected = []
    for district, lines in group_by_key(
        (line[1], line) for line in parse_listing_prices(odd_dir)
    ).items():
        mean, stddev = fmean(line[3] for line in lines), pstdev(
            line[3] for line in lines
        )
        outliers = [line for line in lines if abs(line[3] - mean) > 3 * stddev > 0]
        expected += [
            (line[0], district, line[3], (line[3] - mean) / stddev) for line in outliers
        ]
    assert expected
    assert_same_rows(prices.price_outliers(spark, odd_dir), expected)


def test_tag_totals_and_max_plays_include_every_tag(spark, filled_dir):
    expected = []
    for tag, rows in group_by_key(explode_artist_tags(filled_dir)).items():
        listeners, plays = (
            [row[column] for row in rows if row[column] is not None]
            for column in ("listeners_lastfm", "scrobbles_lastfm")
        )
        total_listeners = sum(listeners) if listeners else None
        expected.append((tag, len(rows), total_listeners, max(plays, default=None)))
    assert any(row[3] is None for row in expected)
    assert_same_rows(catalogue.tag_totals(spark, filled_dir), expected)
    assert_same_rows(
        catalogue.tag_play_records(spark, filled_dir), [row[::3] for row in expected]
    )


def test_top_tag_per_country(spark, odd_dir):
    expected = [
        (country, *min(counts.items(), key=lambda item: (-item[1], item[0])))
        for country, counts in count_tags_by_country(odd_dir).items()
    ]
    assert_same_rows(catalogue.top_tag_per_country(spark, odd_dir), expected)


def test_distinctive_country_tags(spark, odd_dir):
    n_countries = len(
        {row["country_lastfm"] for row in read_rows(odd_dir, "artists")} - {None, ""}
    )
    counts_by_country = {
        country: counts
        for country, counts in count_tags_by_country(odd_dir).items()
        if country
    }
    doc_freq = Counter(tag for counts in counts_by_country.values() for tag in counts)
    expected = []
    for country, counts in counts_by_country.items():
        weights = {
            tag: tf * math.log((n_countries + 1) / (doc_freq[tag] + 1))
            for tag, tf in counts.items()
        }
        top_tags = sorted(weights.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [
            (country, tag, counts[tag], weight, rank)
            for rank, (tag, weight) in enumerate(top_tags, 1)
        ]
    assert_same_rows(catalogue.distinctive_country_tags(spark, odd_dir), expected)


def test_plays_on_listeners_per_country(spark, odd_dir):
    keyed_points = (
        (row["country_lastfm"], (row["listeners_lastfm"], row["scrobbles_lastfm"]))
        for row in read_rows(odd_dir, "artists")
    )
    expected = [
        (country, len(points), *linear_regression(*zip(*points)))
        for country, points in group_by_key(
            item for item in keyed_points if None not in item[1]
        ).items()
        if len(points) >= 10 and len({listeners for listeners, _ in points}) > 1
    ]
    assert_same_rows(
        catalogue.plays_on_listeners_per_country(spark, odd_dir), expected, 1e-7
    )


def test_clean_texts(spark, odd_dir):
    expected = [
        (row["review_id"], re.sub("[^a-z0-9]+", " ", row["review"].lower().strip(" ")))
        for row in read_rows(odd_dir, "reviews")
        if row["review"] is not None
    ]
    assert_same_rows(reviews.clean_texts(spark, odd_dir), expected)


def test_token_weights_by_rating(spark, odd_dir):
    documents = [
        (
            row["rating"],
            Counter(re.findall("[a-z0-9]{2,}|[0-9]", row["review"].lower())),
        )
        for row in read_rows(odd_dir, "reviews")
        if row["review"] is not None
    ]
    doc_freq = Counter(token for _, doc in documents for token in doc)
    docs_by_rating = group_by_key(documents)
    expected = []
    for token in sorted(doc_freq, key=lambda token: (-doc_freq[token], token))[:100]:
        idf = math.log((len(documents) + 1) / (doc_freq[token] + 1))
        counts_by_rating = (
            [doc[token] for doc in docs_by_rating[rating]] for rating in "12345"
        )
        expected.append(
            (
                token,
                *(
                    idf * fmean(counts) if counts else None
                    for counts in counts_by_rating
                ),
            )
        )
    assert_same_rows(reviews.token_weights_by_rating(spark, odd_dir), expected)


def test_bucket_report(spark, odd_dir):
    _, hashes = compute_band_hashes(odd_dir, "feature_vectors")
    sizes_by_band = [Counter(map(bytes, hashes[:, band])).values() for band in range(8)]
    expected = [
        (
            band,
            sum(bucket_sizes),
            len(bucket_sizes),
            max(bucket_sizes),
            sum(math.comb(size, 2) for size in bucket_sizes),
        )
        for band, bucket_sizes in enumerate(sizes_by_band)
    ]
    assert_same_rows(vectors.bucket_report(spark, odd_dir), expected)


def test_recall_report(spark, odd_dir):
    probes, probe_hashes = compute_band_hashes(odd_dir, "probe_vectors")
    corpus, corpus_hashes = compute_band_hashes(odd_dir, "feature_vectors")
    is_neighbor = distance_matrix(probes, corpus) < 0.9
    bit_matches = probe_hashes[:, np.newaxis] == corpus_hashes
    expected = []
    for n_bands, n_bits in product([1, 2, 4, 8], [1, 2, 4, 8, 16]):
        is_candidate = bit_matches[..., :n_bands, :n_bits].all(axis=3).any(axis=2)
        true_positives = (is_candidate & is_neighbor).sum()
        expected.append(
            (
                n_bands,
                n_bits,
                is_candidate.sum(),
                is_neighbor.sum(),
                true_positives,
                true_positives / is_neighbor.sum(),
            )
        )
    assert_same_rows(vectors.recall_report(spark, odd_dir), expected)
