"""Command-line interface with one subcommand per job. Exits with 1 on failed checks and 2 on errors."""

import argparse
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.errors import InputError, StarsiftError
from starsift.functions.sentiment import NEUTRAL_THRESHOLD
from starsift.functions.themes import BANKING_THEMES, ThemeRules
from starsift.models.scorers import LexiconScorer, ModelScorer, Scorer
from starsift.models.text_models import SentimentClassifier
from starsift.models.transformer import TransformerModel
from starsift.operators.feed import REVIEWS_PER_APP, Locale
from starsift.operators.loading import (
    build_bank_dimension,
    count_constraint_violations,
    validate_registry,
)
from starsift.operators.quality import MIN_REVIEWS
from starsift.operators.tokens import Tokenizer, default_stop_words
from starsift.plans import (
    analyze,
    check,
    collect,
    maintenance,
    modelling,
    publish,
    report,
    warehouse,
)
from starsift.plans.end_to_end import STAGES, EndToEndPipeline
from starsift.plans.warehouse import Warehouse
from starsift.queries import catalog
from starsift.session import build_session
from starsift.sources.database import Database, read_properties
from starsift.sources.files import (
    FORMATS,
    read_dataset,
    write_and_reload,
    write_dataset,
)
from starsift.streaming import monitors, stages
from starsift.streaming.job import StreamJob

Command = Callable[[SparkSession, Namespace], int | None]

_SHOWN_ROWS = 50

# Shared option definitions; each subcommand lists the ones it accepts.
OPTIONS = {
    "--input": {
        "required": True,
        "help": "file or folder of Parquet, CSV or JSON Lines",
    },
    "--feed": {
        "required": True,
        "nargs": "+",
        "help": "files, folders or wildcard paths of feed records",
    },
    "--feed-format": {
        "choices": FORMATS,
        "help": "format of the feed (default: by file ending)",
    },
    "--output": {"required": True, "help": "folder for the results"},
    "--save": {
        "help": "save the whole result here as Parquet; only its first rows are shown"
    },
    "--format": {
        "choices": FORMATS,
        "default": "csv",
        "help": "format of the results (default: csv)",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--registry": {"help": "table of the apps to collect: entry_id, bank, app_id"},
    "--banks": {
        "help": "bank dimension to load against (default: made from the registry)"
    },
    "--lang": {"default": Locale().lang},
    "--country": {"default": Locale().country},
    "--per-app": {
        "type": int,
        "default": REVIEWS_PER_APP,
        "help": "newest reviews per app; 0 takes all",
    },
    "--min-rows": {
        "type": int,
        "default": MIN_REVIEWS,
        "help": "fewest reviews that pass",
    },
    "--rules": {
        "help": "table of theme_id, theme, keywords (default: the banking themes)"
    },
    "--stop-words": {"help": "table of word (default: English and banking words)"},
    "--lemmas": {"help": "table of word, lemma (default: none)"},
    "--transformer": {"help": "score with the model exported to ONNX in this folder"},
    "--classifier": {
        "help": "score with the saved sentiment classifier in this folder"
    },
    "--lexicon": {"help": "score with this table of word, polarity"},
    "--scores": {
        "help": "folder of saved verdicts; only reviews without one are scored, and added there"
    },
    "--threshold": {
        "type": float,
        "default": NEUTRAL_THRESHOLD,
        "help": "largest Neutral sentiment",
    },
    "--summary": {"help": "summary CSV to add as an appendix"},
    "--staged": {
        "action": "store_true",
        "help": "the input is staged reviews, not the output of analyze",
    },
    "--stage": {
        "choices": STAGES,
        "help": "run only this stage, even if it has finished",
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--properties": {
        "help": "local file of name=value lines for the connection, such as user and password"
    },
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--max-files": {"type": int, "help": "most files in one batch"},
}
LOCALE = "--lang --country"
SCORER = "--transformer --classifier --lexicon"
ANALYSIS = f"{SCORER} --rules --stop-words --lemmas --threshold"


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse app-store responses into raw reviews."""
    collect.ingest_responses(
        spark, args.input, _registry(spark, args), args.output, _locale(args)
    )


def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Parse feed files into raw reviews, quarantining corrupt records."""
    collect.ingest_feed(
        spark,
        args.feed,
        _registry(spark, args),
        args.output,
        _locale(args),
        args.feed_format,
    )


def collect_reviews(spark: SparkSession, args: Namespace) -> None:
    """Stage one: snapshot, clean and assign ids to each registered app's latest reviews (400 by default)."""
    settings = _locale(args), args.per_app or None, args.format, args.feed_format
    collect.collect_and_clean(
        spark, args.feed, _registry(spark, args), args.output, *settings
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a full snapshot of raw reviews and assign ids."""
    collect.clean_snapshot(spark, args.input, args.output, args.format)


def check_quality(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on cleaned reviews; the exit status is 1 if any check fails."""
    return _report_check_results(check.check_reviews(spark, args.input, args.min_rows))


def score(spark: SparkSession, args: Namespace) -> None:
    """Save a sentiment prediction for each cleaned review that has not been scored yet."""
    modelling.score_reviews(
        read_dataset(spark, args.input, schemas.CLEANED_REVIEWS),
        _scorer(spark, args),
        args.output,
    )


def analyze_reviews(spark: SparkSession, args: Namespace) -> None:
    """Stage two: score and tag cleaned reviews, and summarise each bank."""
    settings = (
        _scorer(spark, args),
        _rules(spark, args),
        _tokenizer(spark, args),
        args.threshold,
        args.format,
    )
    if args.scores:
        analyze.analyze_with_saved_scores(
            spark, args.input, args.scores, args.output, *settings
        )
    else:
        analyze.analyze(spark, args.input, args.output, *settings)


def create_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Create or reset the warehouse with the registry's banks, and show the rejected entries."""
    _output_result(
        Warehouse(spark, args.warehouse).create(_registry(spark, args)), args
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Stage three: validate reviews, insert the new ones into the warehouse and verify it."""
    target = Warehouse(spark, args.warehouse)
    if args.staged:
        load_result = warehouse.load_staged(target, args.input, _rules(spark, args))
    else:
        load_result = warehouse.load_analyzed(target, args.input)
    _output_result(load_result.verification, args)


def verify(spark: SparkSession, args: Namespace) -> int:
    """Show each bank's review count and mean rating; the exit status is 1 if a constraint is violated."""
    target = Warehouse.open(spark, args.warehouse)
    _output_result(target.verify(), args)
    return _report_check_results(
        count_constraint_violations(target.reviews.read(), target.banks.read())
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing sentiment classes and themes in stored reviews."""
    maintenance.backfill_analysis(
        Warehouse.open(spark, args.warehouse).reviews,
        _rules(spark, args),
        args.threshold,
    )


def retag(spark: SparkSession, args: Namespace) -> None:
    """Apply new theme rules to the stored reviews, and show changed labels."""
    changes = maintenance.retag(
        Warehouse.open(spark, args.warehouse).reviews, _rules(spark, args)
    )
    _output_result(changes, args)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the stored reviews partitioned by month, and show the manifest."""
    monthly_archive = maintenance.MonthlyArchive(spark, args.output)
    monthly_archive.write(Warehouse.open(spark, args.warehouse).reviews.read())
    _output_result(monthly_archive.manifest(), args)


def publish_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Insert the warehouse's new banks and reviews into a relational database, and verify it."""
    source = Warehouse.open(spark, args.warehouse)
    database = _create_database(spark, args)
    rejected_df = publish.publish(
        database, source.banks.read(), source.reviews.read()
    ).refused
    path = source.derived_path("unpublished")
    print(
        f"{write_and_reload(rejected_df, path).count()} reviews name an unknown bank; they are saved at {path}"
    )
    _output_result(publish.verify_database(database), args)


def create_database(spark: SparkSession, args: Namespace) -> None:
    """Create the tables in a relational database, insert the registry's banks, and show the rejected entries."""
    database = _create_database(spark, args)
    entries = validate_registry(_registry(spark, args))
    publish.create_tables(database)
    publish.add_banks(database, build_bank_dimension(entries))
    _output_result(entries.filter("reason IS NOT NULL"), args)


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Load staged reviews directly into a relational database and verify it; rejected rows go to --output."""
    staged_df = read_dataset(spark, args.input, schemas.STAGED_REVIEWS)
    _output_result(
        publish.load_database(
            _create_database(spark, args), staged_df, _rules(spark, args), args.output
        ).verification,
        args,
    )


def write_report(spark: SparkSession, args: Namespace) -> None:
    """Stage four: write the report tables. With --rules, the input only needs to be scored."""
    rules = _rules(spark, args) if args.rules else None
    report.report(spark, args.input, args.output, rules, args.summary, args.format)


def write_outline(spark: SparkSession, args: Namespace) -> None:
    """Generate the report outline from the analyzed reviews."""
    report.write_outline(
        report.read_analyzed(spark, args.input), _rules(spark, args), args.output
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run all four stages on the full feed, or resume an interrupted run."""
    EndToEndPipeline(
        spark,
        feed_paths=args.feed,
        output_dir=args.output,
        registry=_registry(spark, args),
        scorer=_scorer(spark, args),
        rules=_rules(spark, args),
        tokenizer=_tokenizer(spark, args),
        banks=read_dataset(spark, args.banks, schemas.BANKS) if args.banks else None,
        locale=_locale(args),
        per_app=args.per_app or None,
        threshold=args.threshold,
        feed_format=args.feed_format,
    ).run(args.stage)


STREAM_JOBS: dict[str, Callable[[SparkSession, Namespace], StreamJob]] = {
    "ingest": lambda spark, args: stages.ResponseIngestion(
        spark, args.output, _registry(spark, args), _locale(args)
    ),
    "clean": lambda spark, args: stages.ReviewCleaning(spark, args.output),
    "analyze": lambda spark, args: stages.FeedAnalysis(
        spark,
        args.output,
        _registry(spark, args),
        _scorer(spark, args),
        _rules(spark, args),
        _locale(args),
    ),
    "load": lambda spark, args: stages.WarehouseLoading(
        Warehouse.open(spark, args.output), _rules(spark, args)
    ),
    "daily-sentiment": lambda spark, args: monitors.DailySentiment(spark, args.output),
    "feed-quality": lambda spark, args: monitors.FeedQuality(
        spark, args.output, _registry(spark, args)
    ),
    "newest-rating": lambda spark, args: monitors.RecentRating(
        spark, args.output, locale=_locale(args)
    ),
    "speed-alerts": lambda spark, args: monitors.SpeedAlerts(spark, args.output),
    "bursts": lambda spark, args: monitors.ComplaintBursts(spark, args.output),
}


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a directory of incoming Parquet files. For the 'load' job, the output is a warehouse."""
    STREAM_JOBS[args.job](spark, args).start(
        args.input, args.every, args.max_files
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of tables."""
    result = catalog()[args.name](spark, args.data_dir)
    if args.output:
        write_dataset(result, args.output)
    else:
        result.show(_SHOWN_ROWS, truncate=80)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starsift", description="App-store review analytics on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    feed_options = f"--feed --feed-format --registry --output {LOCALE}"
    add_command(
        "run", run, f"{feed_options} --banks --stage --per-app {ANALYSIS}"
    ).set_defaults(per_app=0)
    add_command("ingest", ingest, f"--input --registry --output {LOCALE}")
    add_command("ingest-feed", ingest_feed, feed_options)
    add_command("collect", collect_reviews, f"{feed_options} --per-app --format")
    add_command("clean", clean, "--input --output --format")
    add_command("check", check_quality, "--input --min-rows")
    add_command("score", score, f"--input --output {SCORER}")
    add_command(
        "analyze", analyze_reviews, f"--input --output --scores {ANALYSIS} --format"
    )
    add_command("create-warehouse", create_warehouse, "--registry --warehouse --save")
    add_command("load", load, "--input --warehouse --staged --rules --save")
    add_command("verify", verify, "--warehouse --save")
    add_command("backfill", backfill, "--warehouse --rules --threshold")
    add_command("retag", retag, "--warehouse --rules --save")
    add_command("archive", archive, "--warehouse --output --save")
    add_command("publish", publish_warehouse, "--warehouse --url --properties --save")
    add_command(
        "create-database", create_database, "--registry --url --properties --save"
    )
    add_command(
        "load-database",
        load_database,
        "--input --output --url --properties --rules --save",
    )
    add_command("report", write_report, "--input --output --rules --summary --format")
    add_command("outline", write_outline, "--input --output --rules")
    stream_parser = add_command(
        "stream",
        stream,
        f"--input --output --every --max-files --registry --rules {SCORER} {LOCALE}",
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    query_parser = add_command("query", query, "")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{func.__doc__.splitlines()[0]}" for name, func in catalog().items()
    )
    query_parser.add_argument(
        "name",
        choices=catalog(),
        metavar="NAME",
        help="one of the queries listed below",
    )
    query_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output",
        help="save the result here as Parquet, instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )
    try:
        return args.command(spark, args) or 0
    except StarsiftError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _output_result(df: DataFrame, args: Namespace) -> None:
    """Show the first rows of a result, saving the full result first if ``--save`` is set."""
    output_df = write_and_reload(df, args.save) if args.save else df
    output_df.orderBy(output_df.columns[0]).show(_SHOWN_ROWS, truncate=False)


def _report_check_results(checks: DataFrame) -> int:
    results = checks.collect()
    for name, observed, passed in results:
        print(f"{'ok    ' if passed else 'FAILED'} {name}: {observed}")
    return 0 if all(result.passed for result in results) else 1


def _create_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(
        spark, args.url, read_properties(args.properties) if args.properties else None
    )


def _locale(args: Namespace) -> Locale:
    return Locale(args.lang, args.country)


def _registry(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.registry:
        raise InputError("This job needs --registry")
    return read_dataset(spark, args.registry, schemas.APP_REGISTRY)


def _rules(spark: SparkSession, args: Namespace) -> ThemeRules:
    return (
        ThemeRules.from_table(read_dataset(spark, args.rules, schemas.THEME_RULES))
        if args.rules
        else BANKING_THEMES
    )


def _tokenizer(spark: SparkSession, args: Namespace) -> Tokenizer:
    stop_words = (
        read_dataset(spark, args.stop_words, schemas.STOP_WORDS)
        if args.stop_words
        else default_stop_words(spark)
    )
    return Tokenizer(
        stop_words,
        read_dataset(spark, args.lemmas, schemas.WORD_LEMMAS) if args.lemmas else None,
    )


def _scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if sum(map(bool, (args.transformer, args.classifier, args.lexicon))) != 1:
        raise InputError(
            "Choose exactly one of --transformer, --classifier and --lexicon"
        )
    if args.transformer:
        return ModelScorer(TransformerModel(args.transformer))
    if args.classifier:
        return SentimentClassifier.load(args.classifier)
    return LexiconScorer(read_dataset(spark, args.lexicon, schemas.SENTIMENT_LEXICON))
