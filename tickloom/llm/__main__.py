"""Run one of the ready-made corpus jobs and write its result as Parquet."""

from argparse import ArgumentParser

from tickloom.llm.jobs import JOBS
from tickloom.session import build_session

parser = ArgumentParser(prog="tickloom.llm", description=__doc__)
parser.add_argument("job", choices=JOBS)
parser.add_argument("data", help="the folder that holds <table>.parquet")
parser.add_argument("output", help="a new folder for the result")
args = parser.parse_args()
JOBS[args.job](build_session(), args.data).write.parquet(args.output)
