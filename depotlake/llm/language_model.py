"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the whole corpus.

In the Chinese restaurant representation, each context word has a restaurant whose customers are the words that
follow it. Each table is a customer of one shared parent restaurant, which has a uniform base distribution.
Gibbs sweeps alternately resample the context and parent seatings, and predictions are averaged over sweeps.

Model tables are never collected or broadcast. A bigram (a *dish*: a word in one context) is sharded by its
hash, so the restaurant of a very frequent word is spread across all shards. Restaurant totals and the
parent's seating are sharded by word hash. Words and bigrams are identified by 64-bit hashes.

Words are first assigned integer ids, which take a third of the space of hashes in every later shuffle.
Each shard records which document blocks requested its words or bigrams, and responds once sampling is done.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, zeroifnull
from pyspark.sql.types import StructType

from depotlake.llm.batches import hash_strings, lengths_to_offsets, mix64
from depotlake.llm.documents import text_or_empty
from depotlake.llm.parcels import (
    Inbox,
    Route,
    filter_by_topic,
    columns,
    apply_per_receiver,
    pack_message,
    build_lookup_requests,
    store_blocks,
    store_messages,
)
from depotlake.llm.seating import PitmanYor
from depotlake.sources.workspace import temp_directory

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_MAX_SLOTS = 2**31
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
Messages = Iterator[pa.RecordBatch]


class _Totals(NamedTuple):
    customers: int
    tables: int


def _tokenize(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into lowercase words. A single trailing space yields an empty end-of-sequence (EOS) token."""
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_rtrim_whitespace(texts), " ", "")
    )
    return pc.ascii_split_whitespace(pc.ascii_lower(padded))


def _pack_bigram_slots(block: Inbox) -> np.ndarray:
    """Pack each token's context slot and its own slot into a single integer."""
    slots = block["positions"]["slot"].to_numpy().astype(np.int64)
    # A text's first word always follows an EOS token, so EOS also serves as the start-of-sequence context.
    return np.roll(slots, 1) * _MAX_SLOTS + slots


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts.view(np.uint64)) + words.view(np.uint64))


def _to_local_indices(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bigrams' sorted distinct word ids, and the indices of their contexts and words in that array."""
    encoded = pa.array(np.concatenate([contexts, words])).dictionary_encode()
    ids, indices = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return ids, *np.split(indices[encoded.indices.to_numpy()], 2)


def _training_mask(block: Inbox) -> np.ndarray:
    return np.repeat(*columns(block["documents"], "learn", "length"))


def _sums(groups: np.ndarray, values: np.ndarray | None, size: int = 0) -> np.ndarray:
    return np.bincount(groups, values, size).astype(np.int64)


def _sum_word_reports(
    reports: pa.Table | None, num_words: int
) -> dict[str, np.ndarray]:
    """Sum the table counts reported by the bigram shards for each word in a shard."""
    names = "in_restaurant", "serving"
    return {
        name: (
            _sums(*columns(reports, "place", name), num_words)
            if reports
            else np.zeros(num_words, int)
        )
        for name in names
    }


def _order_responses_by_slot(
    answers: pa.Table | None, name: str, default: np.ndarray
) -> np.ndarray:
    """Return a column of a block's lookup responses in request order, using ``default`` for missing slots."""
    values = default.copy()
    if answers is not None:
        values[answers["slot"].to_numpy()] = answers[name].to_numpy()
    return values


class _ModelSummary(NamedTuple):
    """Model state held outside the shards: token count, vocabulary size and the parent's totals for each sample."""

    tokens: int
    words: int
    samples: dict[int, _Totals]

    @property
    def uniform(self) -> float:
        """The uniform base probability. All out-of-vocabulary words share one extra vocabulary entry."""
        return 1 / (self.words + 1)


@dataclass(frozen=True)
class _ChineseRestaurantFranchise:
    """Task handlers for each stage, in execution order. The routes send messages to shards and back to blocks."""

    context: PitmanYor
    parent: PitmanYor
    dishes: Route
    words: Route
    blocks: Route
    seed: int
    sampled_sweeps: range

    def count_words(self, block: int, inbox: Inbox) -> Messages:
        hashes = hash_strings(inbox["words"]["word"])
        counts = _sums(
            inbox["positions"]["slot"].to_numpy()[_training_mask(inbox)],
            None,
            len(hashes),
        )
        return self.words.send(
            "counts",
            self.words.shard_of(hashes),
            build_lookup_requests(block, hash=hashes, count=counts),
        )

    def number_words(self, shard: int, inbox: Inbox) -> Messages:
        """Assign word ids as ``rank * num_shards + shard``, ranking by descending frequency within the shard."""
        hashes, counts, blocks, slots = columns(
            inbox["counts"], "hash", "count", "block", "slot"
        )
        _, word_idx = np.unique(hashes, return_inverse=True)
        counts = _sums(word_idx, counts)
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)[word_idx]
        yield pack_message(
            "counts",
            shard,
            pa.table({"count": counts[order]}),
            [counts.sum(), np.count_nonzero(counts)],
        )
        yield pack_message(
            "askers", shard, pa.table({"block": blocks, "slot": slots, "place": ranks})
        )
        yield from self.blocks.send(
            "ids",
            blocks,
            pa.table({"slot": slots, "id": ranks * self.words.count + shard}),
        )

    def count_pairs(self, block: int, inbox: Inbox) -> Messages:
        packed = np.sort(_pack_bigram_slots(inbox) * 2 + _training_mask(inbox))
        starts = np.flatnonzero(np.diff(packed >> 1, prepend=-1))
        ids = inbox["ids"].sort_by("slot")["id"].to_numpy()
        contexts, words = (
            ids[slots] for slots in np.divmod(packed[starts] >> 1, _MAX_SLOTS)
        )
        requests = build_lookup_requests(
            block,
            context=contexts,
            word=words,
            count=np.add.reduceat(packed & 1, starts),
        )
        return self.dishes.send(
            "pairs", self.dishes.shard_of(_hash_bigrams(contexts, words)), requests
        )

    def open_tables(self, shard: int, inbox: Inbox) -> Messages:
        """Initialize the seating with one table per training bigram.

        Most bigrams are singletons: they have one customer, and therefore always one table, and are requested only
        by the block that contains that customer. These are not stored and get no lookup response.
        """
        contexts, words, counts, blocks, slots = columns(
            inbox["pairs"], "context", "word", "count", "block", "slot"
        )
        hashes, bigram_idx = np.unique(
            _hash_bigrams(contexts, words), return_inverse=True
        )
        customers = _sums(bigram_idx, counts)
        source_rows = np.empty(len(hashes), int)
        source_rows[bigram_idx] = np.arange(len(bigram_idx))
        contexts = contexts[source_rows]
        words = words[source_rows]
        yield from self._report(
            "first tables",
            shard,
            *_to_local_indices(contexts, words),
            np.minimum(customers, 1),
        )

        keep_mask = (customers > 1) | (customers == 1) & (np.bincount(bigram_idx) > 1)
        if keep_mask.any():
            ids, contexts, words = _to_local_indices(
                contexts[keep_mask], words[keep_mask]
            )
            yield pack_message(
                "dishes",
                shard,
                pa.table(
                    {
                        "context": contexts,
                        "word": words,
                        "customers": customers[keep_mask],
                    }
                ),
            )
            requests = pa.table(
                {
                    "block": blocks,
                    "slot": slots,
                    "place": (keep_mask.cumsum() - 1)[bigram_idx],
                }
            )
            yield pack_message("askers", shard, requests.filter(keep_mask[bigram_idx]))
            yield from self._report(
                "more tables", shard, ids, contexts, words, np.zeros(len(words))
            )

    def _report(
        self,
        topic: str,
        shard: int,
        ids: np.ndarray,
        contexts: np.ndarray,
        words: np.ndarray,
        tables: np.ndarray,
    ) -> Messages:
        """Send table counts to the word shards, summed by context (``in_restaurant``) and by word (``serving``)."""
        sums = {
            "in_restaurant": _sums(contexts, tables, len(ids)),
            "serving": _sums(words, tables, len(ids)),
        }
        ranks, word_shards = np.divmod(ids, self.words.count)
        report = pa.table({"place": ranks, "shard": np.full(len(ids), shard), **sums})
        return self.words.send(topic, word_shards, report)

    def gather_tables(self, shard: int, inbox: Inbox) -> Messages:
        yield pack_message(
            "vocabulary",
            shard,
            pa.table(
                _sum_word_reports(inbox.get("first tables"), len(inbox["counts"]))
            ),
        )

    def seat_parent(
        self,
        sweep: int,
        prev_totals: _Totals,
        base_prob: float,
        shard: int,
        inbox: Inbox,
    ) -> Messages:
        """Resample the parent seating from the contexts' tables, then draw the variables for resampling the contexts."""
        initial = inbox["vocabulary"]
        reports = inbox.get("more tables")
        additional = _sum_word_reports(reports, len(initial))
        context_tables, customers = (
            initial[name].to_numpy() + additional[name]
            for name in ("in_restaurant", "serving")
        )

        # The parent is a single restaurant, so all shards must draw the same new-table weight for it.
        new_table_weight = self.parent.draw_openness(
            prev_totals.tables, np.random.default_rng([self.seed, sweep, 1])
        )
        # Use a separate RNG per draw so out-of-vocabulary words at the end of a shard do not affect other words.
        tables_rng, probability_rng, weight_rng = np.random.default_rng(
            [self.seed, sweep, 2, shard]
        ).spawn(3)
        tables = self.parent.draw_tables(
            customers, np.full(len(customers), new_table_weight * base_prob), tables_rng
        )
        seating = pa.table(
            {"in_restaurant": context_tables, "serving": customers, "tables": tables}
        )
        yield pack_message(
            f"parent {sweep}", shard, seating, [customers.sum(), tables.sum()]
        )
        if reports and sweep < self.sampled_sweeps[-1]:
            mass = self.parent.strength + prev_totals.customers
            probability = (
                probability_rng.gamma(
                    self.parent.predict(customers, tables, *prev_totals, base_prob)
                    * mass
                )
                / mass
            )
            draws = {
                "probability": probability,
                "openness": self.context.draw_openness(context_tables, weight_rng),
            }
            ranks, bigram_shards = columns(reports, "place", "shard")
            draws = {
                name: values[ranks].astype(np.float32) for name, values in draws.items()
            }
            ids = ranks * self.words.count + shard
            yield from self.dishes.send(
                "draws", bigram_shards, pa.table({"id": ids, **draws})
            )

    def seat_contexts(self, sweep: int, shard: int, inbox: Inbox) -> Messages:
        contexts, words, customers = columns(
            inbox["dishes"], "context", "word", "customers"
        )
        ids, new_table_weight, probability = columns(
            inbox["draws"].sort_by("id"), "id", "openness", "probability"
        )
        rng = np.random.default_rng([self.seed, sweep, 3, shard])
        tables = self.context.draw_tables(
            customers,
            new_table_weight[contexts].astype(float) * probability[words],
            rng,
        )
        yield pack_message(f"contexts {sweep}", shard, pa.table({"tables": tables}))
        yield from self._report("more tables", shard, ids, contexts, words, tables - 1)

    def answer(self, level: str, shard: int, inbox: Inbox) -> Messages:
        """Respond to the blocks' lookup requests with the counts and each sample's seating at this level."""
        blocks, slots, indices = columns(inbox["askers"], "block", "slot", "place")
        stats = {
            "count": (
                inbox["counts"]["count"]
                if level == "parent"
                else inbox["dishes"]["customers"]
            )
        }
        for sweep in self.sampled_sweeps:
            seating = inbox[f"{level} {sweep}"]
            stats |= {f"{name} {sweep}": seating[name] for name in seating.column_names}
        return self.blocks.send(
            level, blocks, pa.table(stats).take(indices).append_column("slot", [slots])
        )

    def score(
        self, model: _ModelSummary, block: int, inbox: Inbox
    ) -> Iterator[pa.RecordBatch]:
        bigrams, bigram_idx = np.unique(_pack_bigram_slots(inbox), return_inverse=True)
        context_slots, word_slots = np.divmod(bigrams, _MAX_SLOTS)
        # A bigram with no response has at most one customer, located in this block, and as many tables as customers.
        local_customers = _sums(bigram_idx[_training_mask(inbox)], None, len(bigrams))
        get_bigram_stat = partial(
            _order_responses_by_slot, inbox.get("contexts"), default=local_customers
        )
        get_word_stat = partial(
            _order_responses_by_slot,
            inbox["parent"],
            default=np.zeros(len(inbox["parent"]), np.int64),
        )
        customers = get_bigram_stat("count")
        counts = get_word_stat("count")

        prob_sum = np.zeros(len(bigrams))
        for sweep, totals in model.samples.items():
            parent_counts = get_word_stat(f"serving {sweep}"), get_word_stat(
                f"tables {sweep}"
            )
            parent_probs = self.parent.predict(*parent_counts, *totals, model.uniform)
            # Each occurrence of a word is followed by one token, so its count equals its restaurant's customer count.
            context_totals = (
                counts[context_slots],
                get_word_stat(f"in_restaurant {sweep}")[context_slots],
            )
            prob_sum += self.context.predict(
                customers,
                get_bigram_stat(f"tables {sweep}"),
                *context_totals,
                parent_probs[word_slots],
            )

        base_score = np.log10(
            (counts + BASE_SMOOTHING)
            / (model.tokens + BASE_SMOOTHING * (model.words + 1))
        )
        score = np.log10(prob_sum / len(model.samples))
        metrics = {
            "n_known": np.sign(counts)[word_slots],
            "base_score": base_score[word_slots],
            "score": score,
        }
        lengths = inbox["documents"]["length"].to_numpy()
        sums = {
            name: np.add.reduceat(value[bigram_idx], lengths_to_offsets(lengths)[:-1])
            for name, value in metrics.items()
        }
        yield pa.record_batch(
            {
                "doc_id": inbox["documents"]["doc_id"].combine_chunks(),
                "n_tokens": lengths,
                **sums,
            }
        )


def _sum_totals(messages: DataFrame) -> tuple[int, int]:
    return tuple(
        messages.agg(
            *[zeroifnull(F.sum(get("totals", index))) for index in (0, 1)]
        ).first()
    )


def _sample_seatings(
    franchise: _ChineseRestaurantFranchise, counts: DataFrame, initial_state: DataFrame
) -> tuple[_ModelSummary, DataFrame]:
    """Run the Gibbs sampler from one table per bigram. Return the samples' totals and their seatings at both levels."""
    summary = _ModelSummary(*_sum_totals(counts), samples={})
    seatings = []
    totals = _Totals(summary.tokens, summary.words)
    bigrams = filter_by_topic(initial_state, "dishes")
    context_state = initial_state
    with temp_directory(counts.sparkSession) as temp_dir:
        initial_tables = franchise.words.carry(
            filter_by_topic(initial_state, "first tables")
        )
        vocabulary = store_messages(
            apply_per_receiver(
                initial_tables, franchise.gather_tables, residents=counts
            ),
            temp_dir,
        )
        for sweep in range(franchise.sampled_sweeps.stop):
            reports = franchise.words.carry(
                filter_by_topic(context_state, "more tables")
            )
            resample_parent = partial(
                franchise.seat_parent, sweep, totals, summary.uniform
            )
            parent_state = store_messages(
                apply_per_receiver(reports, resample_parent, residents=vocabulary),
                temp_dir,
            )
            totals = _Totals(*_sum_totals(parent_state))
            if sweep in franchise.sampled_sweeps:
                summary.samples[sweep] = totals
                seatings += [
                    filter_by_topic(context_state, f"contexts {sweep}"),
                    filter_by_topic(parent_state, f"parent {sweep}"),
                ]
            if sweep < franchise.sampled_sweeps[-1]:
                draws = franchise.dishes.carry(filter_by_topic(parent_state, "draws"))
                resample_contexts = partial(franchise.seat_contexts, sweep + 1)
                context_state = store_messages(
                    apply_per_receiver(draws, resample_contexts, residents=bigrams),
                    temp_dir,
                )
        return summary, store_messages(reduce(DataFrame.union, seatings))


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    context_prior: PitmanYor = PitmanYor(discount=0.75, strength=1),
    parent_prior: PitmanYor = PitmanYor(discount=0.7, strength=100),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = 8 * 2**20,
    rows_per_shard: int = 1_200_000,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score the full text of every row.

    Texts are split on ASCII whitespace, with A to Z lowercased, and end with one EOS token. The result has
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the text's log10
    probability, with predictions averaged over ``samples`` sweeps after ``burn_in``), ``perplexity`` and
    ``base_score`` (the log10 probability under a smoothed unigram model).

    A null or empty text has only the EOS token. Duplicate rows are each counted and scored, as are rows with null
    or duplicate ids. Without training data, all scores are zero. Other columns are ignored, and empty input yields
    empty output. ``block_bytes`` and ``rows_per_shard`` limit how much data a task holds in memory at a time.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError("samples must be positive, and burn_in must not be negative")
    is_training = coalesce(learn_from, lit(False)).alias("learn")
    blocks = store_blocks(
        docs.select("doc_id", is_training, text_or_empty()), _tokenize, block_bytes
    )
    routes = (
        *(
            Route.to_shards(num_rows, rows_per_shard)
            for num_rows in (blocks.positions, blocks.words)
        ),
        blocks.route,
    )
    franchise = _ChineseRestaurantFranchise(
        context_prior,
        parent_prior,
        *routes,
        seed,
        range(burn_in + 1, burn_in + samples + 1),
    )
    texts = filter_by_topic(blocks.parcels, "documents", "positions")

    counts = franchise.words.carry(
        apply_per_receiver(blocks.parcels, franchise.count_words)
    )
    words = store_messages(apply_per_receiver(counts, franchise.number_words))
    bigrams = apply_per_receiver(
        blocks.route.carry(filter_by_topic(words, "ids")),
        franchise.count_pairs,
        residents=texts,
    )
    initial_state = store_messages(
        apply_per_receiver(franchise.dishes.carry(bigrams), franchise.open_tables)
    )
    summary, seatings = _sample_seatings(
        franchise, filter_by_topic(words, "counts"), initial_state
    )

    def build_responses(level: str, shard_state: DataFrame) -> DataFrame:
        level_seatings = seatings.filter(col("topic").startswith(level))
        return apply_per_receiver(
            shard_state.union(level_seatings), partial(franchise.answer, level)
        )

    responses = build_responses("parent", filter_by_topic(words, "askers", "counts"))
    responses = responses.union(
        build_responses("contexts", filter_by_topic(initial_state, "askers", "dishes"))
    )
    schema = StructType.fromDDL(
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    scored = apply_per_receiver(
        blocks.route.carry(responses), partial(franchise.score, summary), schema, texts
    )
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scored.withColumns(
        {"train_tokens": lit(summary.tokens).cast("long"), "perplexity": perplexity}
    )
