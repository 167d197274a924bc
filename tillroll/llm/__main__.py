"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
import inspect

from tillroll.llm.exact_search import search_exactly
from tillroll.llm.graph_search import search_approximately
from tillroll.llm.language_id import identify_languages
from tillroll.llm.language_model import score_likelihoods
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import group_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import select_quality
from tillroll.llm.token_store import store_token_ids
from tillroll.llm.toxicity import score_toxicity
from tillroll.session import build_session

JOBS = [
    select_quality,
    identify_languages,
    score_toxicity,
    score_likelihoods,
    group_near_duplicates,
    mix_sources,
    store_token_ids,
    pack_documents,
    search_exactly,
    search_approximately,
]

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=inspect.getdoc(job))
        command.add_argument(
            "data_dir",
            help="the folder that holds <table>.parquet for each input table",
        )
        command.add_argument("result", help="a new folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args()
    args.job(build_session(), args.data_dir).write.parquet(args.result)
