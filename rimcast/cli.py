"""Command-line interface: ``python -m rimcast <command> --input <folders> --output <folder>``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rimcast.jobs import audit, exploratory_tree, ingest, score, whole_frame
from rimcast.jobs.cross_validate import out_of_fold_predictions
from rimcast.jobs.history import History
from rimcast.jobs.maintain import GameStore, SeasonStatsStore
from rimcast.jobs.rescore import ForecastStore
from rimcast.jobs.selection import select_and_tune
from rimcast.jobs.train import LEARNERS, TREE_LEARNERS, train_and_save
from rimcast.models.boosting import GradientBoosting
from rimcast.models.logistic import LogisticRegression
from rimcast.models.network import DECAYS, NeuralNetwork
from rimcast.models.pruned_tree import TreeRules
from rimcast.models.store import load_models
from rimcast.operators.drift import FIRST_DIFFERENCE, LAST_DIFFERENCE
from rimcast.plans.catalog import QUERIES
from rimcast.session import build_session
from rimcast.sources.frames import store
from rimcast.sources.schemas import BASE_SNAPSHOT, UPCOMING_STAGE, SCHEMAS
from rimcast.sources.tables import Tables
from rimcast.sources.text_files import read_lines
from rimcast.streaming import corrections, forecasts, results
from rimcast.streaming.feeds import run_available_now, read_parquet_stream

# Source table that defines the input schema of each streaming job.
STREAM_SOURCES = {
    "ingest": "result_lines",
    "unique-games": "regular_games",
    "records": "regular_games",
    "daily-games": "regular_games",
    "corrected-records": "game_corrections",
    "scoreboard": "forecasts",
    "answers": "candidate_matchups",
}


def _run_profiles(tables: Tables, options: Namespace) -> None:
    """Write one profile per team and season."""
    store(History(tables, names=True).profiles(), f"{options.output}/team_profiles")


def _run_train(tables: Tables, options: Namespace) -> None:
    """Tune and compare the classifiers, and save two of them."""
    learners = [learner for learner in LEARNERS if learner.name in options.learners]
    train_and_save(tables, options.output, learners, options.thorough).show(
        truncate=False
    )


def _run_feature_selection(tables: Tables, options: Namespace) -> None:
    """Select the top 40 features with a tuned random forest, and tune two models on them."""
    summary = select_and_tune(
        History(tables), f"{options.output}/selection", *TREE_LEARNERS
    )
    summary.where("best").show()


def _run_decision_tree(tables: Tables, options: Namespace) -> None:
    """Fit a decision tree, cross-validate its pruning, and list its rules and surrogate splits."""
    df = History(tables).frame
    path = f"{options.output}/tree"
    rules = TreeRules(options.cp)
    exploratory_tree.prune_and_validate(df, path, rules).orderBy("splits").show()
    exploratory_tree.find_surrogates(df, path, rules)


def _run_random_forest(tables: Tables, options: Namespace) -> None:
    """Fit a full-depth random forest and compute out-of-bag predictions for every game."""
    path = f"{options.output}/forest"
    whole_frame.out_of_bag_votes(
        History(tables).frame, path, options.trees, options.mtry
    )


def _run_gradient_boosting(tables: Tables, options: Namespace) -> None:
    """Fit boosted trees on all games and export them as a self-contained scoring table."""
    learner = GradientBoosting([options.trees], [options.shrinkage], [options.depth])
    path = f"{options.output}/boosted_trees"
    whole_frame.export_boosted_trees(History(tables).frame, path, learner)


def _run_neural_network(tables: Tables, options: Namespace) -> None:
    """Cross-validate networks of several sizes and weight decays, and write their weights."""
    learner = NeuralNetwork(options.sizes, options.decays)
    path = f"{options.output}/network"
    networks = whole_frame.tune_penalised_network(History(tables).frame, path, learner)
    networks.drop("weights").show()


def _run_drift_report(tables: Tables, options: Namespace) -> None:
    """Report feature drift between the training games and upcoming matchups."""
    store(
        audit.compute_candidate_drift(History(tables), *options.columns),
        f"{options.output}/drift",
    )


def _run_score(tables: Tables, options: Namespace) -> None:
    """Score candidate matchups with saved models, and write submissions and a report."""
    score.score_and_export(
        tables, options.models, options.output, options.stage, options.single_file
    )


def _run_rescore(tables: Tables, options: Namespace) -> None:
    """Merge corrections into the stored games and recompute the affected probabilities."""
    forecast_store = ForecastStore(tables, options.models, options.output)
    forecast_store.create()
    forecast_store.correct(tables["game_corrections"])


def _run_score_past(tables: Tables, options: Namespace) -> None:
    """Write a submission covering every possible matchup in past tournaments."""
    score.score_past_tournaments(
        tables, options.output, options.seasons, options.single_file
    )


def _run_fill_brackets(tables: Tables, options: Namespace) -> None:
    """Fill in a season's brackets."""
    store(
        score.fill_brackets(tables, options.season), f"{options.output}/bracket_picks"
    )


def _run_cross_validation(tables: Tables, options: Namespace) -> None:
    """Write out-of-fold logistic regression probabilities, resuming any interrupted run."""
    folds_dir = f"{options.output}/folds"
    scored = out_of_fold_predictions(
        History(tables).frame, LogisticRegression(), folds_dir
    )
    store(scored, f"{options.output}/predictions")


def _run_ingest(tables: Tables, options: Namespace) -> None:
    """Ingest raw result files from the input directories, quarantining invalid lines."""
    ingest.ingest_result_lines(read_lines(tables.spark, tables.folders), options.output)


def _run_import(tables: Tables, options: Namespace) -> None:
    """Import a provider's CSV files from the first input directory as typed tables."""
    paths_by_table = defaultdict(list)
    for name, path in options.file:
        paths_by_table[name].append(f"{tables.folders[0]}/{path}")
    ingest.import_files(
        tables.spark, paths_by_table, dict(options.heading), options.output
    )


def _run_validation(tables: Tables, options: Namespace) -> None:
    """Validate box scores and separate valid from invalid records."""
    violations = ingest.validate_box_scores(tables["regular_games"], options.output)
    violations.groupBy("rule").count().show()


def _run_corrections(tables: Tables, options: Namespace) -> None:
    """Merge corrections into the stored games."""
    game_store = GameStore(tables.spark, f"{options.output}/games")
    game_store.create(tables["regular_games"])
    game_store.correct(tables["game_corrections"])


def _run_refresh(tables: Tables, options: Namespace) -> None:
    """Merge a later snapshot's games into the stored season statistics."""
    stats_store = SeasonStatsStore(tables.spark, f"{options.output}/season_stats")
    stats_store.create(tables.base_snapshot()["regular_games"])
    new_games = tables["regular_games"].where(F.col("snapshot") == options.snapshot)
    stats_store.refresh(new_games, options.snapshot)


def _build_stream_writer(
    stream: DataFrame, tables: Tables, options: Namespace
) -> DataStreamWriter:
    path = f"{options.output}/{options.job}"
    match options.job:
        case "ingest":
            return results.ingest_lines(stream, path)
        case "unique-games":
            return results.unique_games(stream, path)
        case "records":
            return results.live_records(stream, path)
        case "daily-games":
            return results.build_daily_games_writer(stream, tables["seasons"], path)
        case "corrected-records":
            return corrections.build_corrected_records_writer(
                tables["regular_games"], stream, path
            )
        case "scoreboard":
            return forecasts.build_scoreboard_writer(
                stream, tables["tourney_games"], path
            )
        case _:
            models = load_models(
                tables.spark, options.models or f"{options.output}/models"
            )
            model = models[LogisticRegression.name]
            return forecasts.build_scoring_writer(
                stream, History(tables).sheets, model, path
            )


def _run_stream(tables: Tables, options: Namespace) -> None:
    """Run a streaming job on Parquet files arriving in the inbox directory."""
    stream = read_parquet_stream(
        tables.spark, options.inbox, SCHEMAS[STREAM_SOURCES[options.job]]
    )
    writer = _build_stream_writer(stream, tables, options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_query(tables: Tables, options: Namespace) -> None:
    """Run a predefined query on the first input directory and write the result."""
    result = QUERIES[options.name](tables.spark, tables.folders[0])
    store(result, f"{options.output}/{options.name}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rimcast")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", nargs="+", required=True, help="input folders, newest first"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that receives the results"
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="read a table from a file or folder of any name; may be repeated",
        )
        subparser.set_defaults(run=handler)
        return subparser

    learner_names = [learner.name for learner in LEARNERS]
    add_command("profiles", _run_profiles)
    train = add_command("train", _run_train)
    train.add_argument(
        "--learners", nargs="+", choices=learner_names, default=learner_names
    )
    train.add_argument(
        "--thorough", action="store_true", help="also tune the top-feature refits"
    )
    add_command("select", _run_feature_selection)
    add_command("tree", _run_decision_tree).add_argument(
        "--cp", type=Fraction, default=TreeRules.cp
    )
    forest = add_command("forest", _run_random_forest)
    boost = add_command("boost", _run_gradient_boosting)
    forest.add_argument("--trees", type=int, default=500)
    forest.add_argument(
        "--mtry", type=int, default=2, help="features that a split tries"
    )
    boost.add_argument("--trees", type=int, default=300)
    boost.add_argument("--shrinkage", type=float, default=0.0025)
    boost.add_argument(
        "--depth", type=int, default=8, help="twice the levels of a tree"
    )
    network = add_command("network", _run_neural_network)
    network.add_argument("--sizes", nargs="+", type=int, default=NeuralNetwork.sizes)
    network.add_argument("--decays", nargs="+", type=float, default=DECAYS)
    add_command("drift", _run_drift_report).add_argument(
        "--columns",
        nargs=2,
        default=(FIRST_DIFFERENCE, LAST_DIFFERENCE),
        metavar=("FIRST", "LAST"),
    )
    score_upcoming = add_command("score", _run_score)
    score_past = add_command("score-past", _run_score_past)
    for scorer in (score_upcoming, add_command("rescore", _run_rescore)):
        scorer.add_argument(
            "--models", required=True, help="the models folder that train wrote"
        )
    score_upcoming.add_argument("--stage", type=int, default=UPCOMING_STAGE)
    score_past.add_argument(
        "--seasons", nargs="+", type=int, default=score.PAST_SEASONS
    )
    for scorer in (score_upcoming, score_past):
        scorer.add_argument(
            "--single-file", action="store_true", help="one file per small output"
        )
    add_command("pick", _run_fill_brackets).add_argument(
        "--season", type=int, default=score.UPCOMING_SEASON
    )
    add_command("cross-validate", _run_cross_validation)
    add_command("ingest", _run_ingest)
    importer = add_command("import", _run_import)
    pair_kwargs = {"nargs": 2, "action": "append"}
    importer.add_argument(
        "--file", **pair_kwargs, required=True, metavar=("TABLE", "FILE")
    )
    importer.add_argument(
        "--heading", **pair_kwargs, default=[], metavar=("HEADING", "COLUMN")
    )
    add_command("validate", _run_validation)
    add_command("correct", _run_corrections)
    add_command("refresh", _run_refresh).add_argument(
        "--snapshot", type=int, default=BASE_SNAPSHOT + 1
    )
    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAM_SOURCES)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--models", help="for answers; by default the output's models folder"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add_command("query", _run_query).add_argument("name", choices=sorted(QUERIES))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(
        Tables(build_session(), *options.input, paths=dict(options.table)), options
    )
