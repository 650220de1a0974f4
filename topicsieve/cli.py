"""Naive Bayes text classification on Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from topicsieve.functions.labels import NEWS_CLASSES
from topicsieve.operators.backfill import backfill
from topicsieve.operators.releases import Releases, compare_models, load_serving_model
from topicsieve.operators.scoring import predict
from topicsieve.operators.tokenizer import Tokenizer
from topicsieve.plans import maintenance, text_files
from topicsieve.plans.catalog import JOBS
from topicsieve.session import start_session
from topicsieve.sources import lines
from topicsieve.sources.english import english_stop_words
from topicsieve.sources.folders import require_path_absent
from topicsieve.sources.models import load_model, save_model
from topicsieve.sources.tables import SCHEMAS
from topicsieve.streaming import labels, stories
from topicsieve.streaming.runner import Inbox

STORY_STREAMS = {
    "predictions": stories.classify_stories,
    "hourly-counts": stories.count_classes_by_hour,
    "new-words": stories.watch_new_words,
}

# Short flags for the six path options used when classifying text files.
SHORT_FLAGS = {
    "train-docs": ["-x"],
    "train-labels": ["-y"],
    "test-docs": ["-xs"],
    "gold-labels": ["-ys"],
    "output": ["-o"],
    "stop-words": ["-stop"],
}

OPTIONS = {
    "train-docs": {"help": "training documents, one per line"},
    "train-labels": {"help": "their label lines, in the same order"},
    "test-docs": {"help": "documents to classify, one per line"},
    "gold-labels": {"help": "their true label lines, to measure accuracy"},
    "stop-words": {"help": "words to ignore, one per line"},
    "classes": {"nargs": "+", "default": NEWS_CLASSES, "help": "the labels to learn"},
    "line-aligned": {
        "action": "store_true",
        "help": "answer every line, and write in parallel",
    },
    "output": {"help": "the folder to write"},
    "labels": {"help": "a label or predicted class for each document, one per line"},
    "block-lines": {
        "type": int,
        "default": 50,
        "help": "document lines to judge together",
    },
    "max-shift": {
        "type": int,
        "default": 20,
        "help": "the greatest slip to look for, in lines",
    },
    "model": {"help": "the folder of a saved model, or to classify with, of releases"},
    "versions": {"nargs": 2, "type": int, "help": "the old and the new version"},
    "version": {"type": int, "help": "the release to put back into service"},
    "predictions": {"help": "the folder of stored predictions"},
    "documents": {"help": "Parquet files with their doc_id and text"},
    "models": {"nargs": "+", "help": "the folders of saved models"},
    "stories": {"help": "Parquet files with the columns of story_feed"},
    "entries": {"help": "Parquet files with the columns of label_feed"},
    "first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "as YYYY-MM-DD",
    },
    "last-day": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "as YYYY-MM-DD",
    },
    "redo": {"action": "store_true", "help": "replace days that are already finished"},
    "keep": {"choices": STORY_STREAMS, "help": "the table to keep current"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "job": {
        "choices": JOBS,
        "metavar": "JOB",
        "help": "a name that the jobs command lists",
    },
    "data": {"help": "the folder of standard tables"},
    "store": {"help": "where to keep the model, report or table that some jobs write"},
}


def classify(args: argparse.Namespace) -> None:
    """Train on text files, then write test predictions, print the accuracy, or both."""
    result = text_files.classify_files(
        start_session(),
        args.train_docs,
        args.train_labels,
        args.test_docs,
        gold_labels=args.gold_labels,
        output=args.output,
        stop_words=args.stop_words,
        classes=args.classes,
        line_aligned=args.line_aligned,
    )
    if result.accuracy is not None:
        accuracy_pct = result.accuracy.first().accuracy_pct
        print("nothing to grade" if accuracy_pct is None else accuracy_pct)


def train(args: argparse.Namespace) -> None:
    """Train on text files and save the model."""
    spark = start_session()
    require_path_absent(spark, args.output)
    input_paths = (args.train_docs, args.train_labels, args.stop_words)
    save_model(
        text_files.train_from_files(spark, *input_paths, args.classes), args.output
    )


def score(args: argparse.Namespace) -> None:
    """Classify text lines with a saved model into a Parquet table keyed by line number."""
    spark = start_session()
    require_path_absent(spark, args.output)
    docs_df = lines.read_documents(spark, args.test_docs)
    predict(load_serving_model(spark, args.model), docs_df).write.parquet(args.output)


def merge(args: argparse.Namespace) -> None:
    """Merge saved models into one."""
    maintenance.merge_saved_models(start_session(), args.models, args.output)


def compare(args: argparse.Namespace) -> None:
    """Write the words whose log-odds changed most between two versions of a saved model."""
    spark = start_session()
    require_path_absent(spark, args.output)
    old_model, new_model = (
        load_model(spark, args.model, version) for version in args.versions
    )
    compare_models(old_model, new_model).write.parquet(args.output)


def grade(args: argparse.Namespace) -> None:
    """Evaluate an existing predictions file against gold labels, without training."""
    text_files.grade_file(start_session(), args.labels, args.gold_labels).show()


def find_slips(args: argparse.Namespace) -> None:
    """Write the line offset between a label file and its documents for each block of lines."""
    spark = start_session()
    require_path_absent(spark, args.output)
    options = (args.test_docs, args.labels, args.block_lines, args.max_shift)
    text_files.find_slips(
        load_serving_model(spark, args.model), *options
    ).write.parquet(args.output)


def repair_slips(args: argparse.Namespace) -> None:
    """Write a copy of a label file with shifted lines realigned to their documents."""
    options = (
        args.test_docs,
        args.labels,
        args.output,
        args.block_lines,
        args.max_shift,
    )
    text_files.repair_slips(load_serving_model(start_session(), args.model), *options)


def roll_back(args: argparse.Namespace) -> None:
    """Roll back to an earlier model release and update the stored predictions."""
    spark = start_session()
    docs_df = spark.read.parquet(args.documents)
    Releases(spark, args.model).roll_back(args.version, docs_df, args.predictions)


def backfill_days(args: argparse.Namespace) -> None:
    """Classify an archive of stories into a table partitioned by day."""
    spark = start_session()
    stories_df = spark.read.schema(SCHEMAS["story_feed"]).parquet(args.stories)
    model = load_serving_model(spark, args.model)
    written_days = backfill(
        model, stories_df, args.output, args.first_day, args.last_day, args.redo
    )
    print(f"wrote {len(written_days)} days")


def stream_stories(args: argparse.Namespace) -> None:
    """Apply a saved model to story files as they arrive."""
    spark = start_session()
    job = STORY_STREAMS[args.keep]
    model = load_serving_model(spark, args.model)
    job(
        spark, model, Inbox(args.stories), args.output, every=args.every
    ).awaitTermination()


def stream_training(args: argparse.Namespace) -> None:
    """Incrementally train a saved model on label entries as they arrive."""
    spark = start_session()
    stories_df = spark.read.schema(SCHEMAS["story_feed"]).parquet(args.stories)
    stop_words = (
        lines.read_stop_words(spark, args.stop_words) if args.stop_words else None
    )
    tokenizer = Tokenizer.ignoring(stop_words)
    labels.train_continuously(
        stories_df, Inbox(args.entries), args.model, args.classes, tokenizer, args.every
    ).awaitTermination()


def stream_accuracy(args: argparse.Namespace) -> None:
    """Track daily accuracy by evaluating story predictions against incoming label entries."""
    spark = start_session()
    model = load_serving_model(spark, args.model)
    inboxes = (Inbox(args.stories), Inbox(args.entries))
    query = labels.monitor_accuracy(
        spark, model, *inboxes, args.output, every=args.every
    )
    query.awaitTermination()
    labels.daily_accuracy(spark, args.output).orderBy(
        "received_on", ascending=False
    ).show()


def english_stop_list(args: argparse.Namespace) -> None:
    """Write a stop list of English words and HTML entities."""
    lines.write_lines(english_stop_words(start_session()), "word", "word", args.output)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that run on a folder of standard tables."""
    for name, job in JOBS.items():
        print(f"{name:31}{_get_docstring_summary(job)}")


def run(args: argparse.Namespace) -> None:
    """Run a job by name, and write its result as Parquet or show its first rows."""
    job = JOBS[args.job]
    store_args = [] if args.store is None else [args.store]
    if store_args and "output" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} stores nothing, so it takes no --store")
    spark = start_session()
    if args.output is None:
        job(spark, args.data, *store_args).show(truncate=80)
    else:
        require_path_absent(spark, args.output)
        job(spark, args.data, *store_args).write.parquet(args.output)


# Maps each command handler to its (required, optional) options.
COMMANDS = {
    classify: (
        ["train-docs", "train-labels", "test-docs"],
        ["gold-labels", "output", "stop-words", "classes", "line-aligned"],
    ),
    train: (["train-docs", "train-labels", "output"], ["stop-words", "classes"]),
    score: (["model", "test-docs", "output"], []),
    merge: (["models", "output"], []),
    compare: (["model", "versions", "output"], []),
    grade: (["labels", "gold-labels"], []),
    find_slips: (
        ["model", "test-docs", "labels", "output"],
        ["block-lines", "max-shift"],
    ),
    repair_slips: (
        ["model", "test-docs", "labels", "output"],
        ["block-lines", "max-shift"],
    ),
    roll_back: (["model", "version", "predictions", "documents"], []),
    backfill_days: (["model", "stories", "output"], ["first-day", "last-day", "redo"]),
    stream_stories: (["model", "stories", "keep", "output"], ["every"]),
    stream_training: (
        ["model", "stories", "entries"],
        ["stop-words", "classes", "every"],
    ),
    stream_accuracy: (["model", "stories", "entries", "output"], ["every"]),
    english_stop_list: (["output"], []),
    jobs: ([], []),
    run: (["job", "data"], ["output", "store"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Invalid input is reported without a traceback."""
    parser = argparse.ArgumentParser(prog="topicsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = _get_docstring_summary(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for option in (*required, *optional):
            flags = [*SHORT_FLAGS.get(option, []), f"--{option}"]
            subparser.add_argument(
                *flags, required=option in required, **OPTIONS[option]
            )
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except (ValueError, FileExistsError, AnalysisException) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
