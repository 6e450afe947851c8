"""Naive pure-Python reference implementations of the operators."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import regex

WHITESPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def remove_shared_lines(rows, indexed_rows, min_documents: int) -> list[tuple]:
    """Drop lines found in at least `min_documents` indexed documents; return `(doc_id, text, n_lines, n_dropped)`."""

    def normalize(line: str) -> str:
        return line.strip(WHITESPACE).translate(_LOWER)

    documents = {(doc_id, text or "") for doc_id, text in indexed_rows}
    doc_counts = Counter(
        key
        for _, text in documents
        for key in set(map(normalize, text.split("\n")))
        if key
    )
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(f"[^{WHITESPACE}]+", (text or "").translate(_LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def similar_pairs(sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    min_jaccard = Fraction(str(threshold))
    pairs = combinations(
        [index for index, shingle_set in enumerate(sets) if shingle_set], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= min_jaccard * len(sets[a] | sets[b])
    ]


def jaccard_groups(rows, width: int, threshold: float) -> list[tuple]:
    """Cluster documents by Jaccard similarity; return `(doc_id, n_shingles, component_id, group_size)`."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in similar_pairs(shingle_sets, threshold):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    groups = [
        [
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        for label in labels
    ]
    return [
        (
            row[0],
            len(shingle_set),
            min((doc_id for doc_id in group if doc_id is not None), default=None),
            len(group),
        )
        for row, shingle_set, group in zip(rows, shingle_sets, groups)
    ]


def naive_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find email addresses, IP addresses, card numbers and phone numbers using unoptimized regexes."""

    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def train_language_classifier(examples):
    """Count all words and character n-grams in `(text, lang)` examples; return a `text -> (lang, score)` function."""

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())

    def featurize(word: str, n: int) -> list[str]:
        padded = f" {word} " if n > 1 else word
        return (
            [padded[start : start + n] for start in range(len(padded) - n + 1)]
            if n
            else [word]
        )

    ngram_sizes = [0, 5, 4, 3, 2, 1]
    counts = defaultdict(Counter)
    labelled_words = [
        (word, lang)
        for text, lang in examples
        if lang not in (None, "und")
        for word in tokenize(text)
    ]
    for word, lang in labelled_words:
        for n in ngram_sizes:
            counts[lang, n].update(featurize(word, n))
    languages = sorted({lang for _, lang in labelled_words})
    totals = {key: freqs.total() for key, freqs in counts.items()}

    def score_feature(lang: str, n: int, feature: str) -> float:
        unseen_prob = min(
            1e-7, 0.1 / max(totals[other_lang, n] for other_lang in languages)
        )
        return (
            math.log(count / totals[lang, n] / unseen_prob)
            if (count := counts[lang, n][feature])
            else 0.0
        )

    def predict(text: str | None) -> tuple[str, float]:
        if not languages or not regex.search(r"\p{L}", text or ""):
            return "und", 0.0
        scores, n_known = dict.fromkeys(languages, 0.0), 0
        for word in tokenize(text):
            for n in ngram_sizes:
                if features := [
                    feat
                    for feat in featurize(word, n)
                    if any(counts[lang, n][feat] for lang in scores)
                ]:
                    n_known += 1
                    for lang in languages:
                        scores[lang] += sum(
                            score_feature(lang, n, feat) for feat in features
                        ) / len(features)
                    break
        best = max(scores, key=scores.get)
        n_words = len(tokenize(text))
        return best, n_known / n_words / sum(
            math.exp((score - scores[best]) / n_words**0.5) for score in scores.values()
        )

    return predict


def line_block_text(html: str, window: int, min_peak_chars: int) -> str:
    """Extract the main text by sliding-window text density. Supports only pages of `div`, `p` and link lists."""
    lines = re.findall(r"</?div[^>]*>|<li>|<p>([^<]*)", html)
    window_sums = [sum(map(len, lines[i : i + window])) for i in range(len(lines) + 1)]
    blocks, start = [], 0
    for i, total in enumerate(window_sums):
        if total == 0:
            if max(window_sums[start : i + 1]) >= min(min_peak_chars, max(window_sums)):
                blocks.append(lines[start:i])
            start = i + 1
    sizes = [
        max(map(len, "".join(line or "\n" for line in block).split("\n")))
        for block in blocks
    ]
    return "\n".join(
        line
        for block, size in zip(blocks, sizes)
        if size >= 0.3 * max(sizes)
        for line in block
        if line
    )


def phrase_counts(rows, max_ngram: int) -> Counter:
    """Count each `(lang, phrase)` in `(text, lang)` rows. The empty phrase holds the language's total word count."""
    counts = Counter()
    for text, lang in rows:
        for segment in re.split("[.,;:!?\n-\r]", (text or "").translate(_LOWER)):
            words = re.findall("[^ \t]+", segment)
            spans = (
                (i, size)
                for i in range(len(words))
                for size in range(min(max_ngram, len(words) - i) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, " ".join(words[i : i + size]))
                for i, size in spans
            )
    return counts


def collocations(
    rows, min_count: int, max_ngram: int, top_k: int, subsumption_percent: int
) -> list[tuple]:
    """Return each language's top collocations as `(lang, rank, phrase, count, left_count, right_count, n_words, score)`."""
    counts = phrase_counts(rows, max_ngram)
    by_lang = defaultdict(list)
    candidates = {
        key: count
        for key, count in counts.items()
        if " " in key[1] and count >= min_count
    }
    for (lang, phrase), count in candidates.items():
        superphrase_counts = [
            n
            for key, n in candidates.items()
            if key[0] == lang and f" {phrase} " in f" {key[1]} "
        ]
        superphrase_counts.remove(count)
        if all(100 * n < subsumption_percent * count for n in superphrase_counts):
            words, total = phrase.split(" "), counts[lang, ""]
            splits = [
                [" ".join(words[:i]), " ".join(words[i:])] for i in range(1, len(words))
            ]
            split_counts = [
                (counts[lang, left], counts[lang, right]) for left, right in splits
            ]
            scored_splits = [
                (left, right, total, 1000 * count * total // (left * right))
                for left, right in split_counts
            ]
            by_lang[lang].append(
                (phrase, count, *min(scored_splits, key=lambda split: split[-1]))
            )
    for lang_rows in by_lang.values():
        lang_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [
        (lang, rank, *row)
        for lang in by_lang
        for rank, row in enumerate(by_lang[lang][:top_k], start=1)
    ]


def feature_buckets(text: str | None, max_ngram: int, n_buckets: int) -> list[int]:
    words = re.findall(
        "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(_LOWER)
    )
    ngrams = (
        words[i : i + size]
        for size in range(1, max_ngram + 1)
        for i in range(len(words) - size + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def importance_resample(
    rows,
    target_texts,
    max_ngram: int,
    n_buckets: int,
    percent: int,
    min_words: int,
    seed: int,
) -> list[tuple]:
    """Resample by importance weight using Gumbel top-k; return `(doc_id, n_features, weight, score, rank)` per row."""
    features = [feature_buckets(text, max_ngram, n_buckets) for _, text in rows]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in feature_buckets(text, max_ngram, n_buckets)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    ratios = {
        b: (target_counts[b] + 1)
        * source_total
        / ((source_counts[b] + 1) * target_total)
        for b in source_counts
    }
    scored_rows = []
    for (doc_id, _), buckets in zip(rows, features):
        weight = sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in buckets
        ) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored_rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible_rows = [
        row
        for row, (_, text) in zip(scored_rows, rows)
        if len(feature_buckets(text, 1, 1)) >= min_words
    ]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(
        eligible_rows[: percent * len(eligible_rows) // 100], start=1
    ):
        row[-1] = rank
    return list(map(tuple, scored_rows))
