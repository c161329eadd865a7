"""Run one of the corpus jobs on a folder of tables, and print or write its result."""

from argparse import ArgumentParser

from dockscore.llm.jobs import JOBS
from dockscore.session import build_session

parser = ArgumentParser(prog="dockscore.llm", description=__doc__)
parser.add_argument("job", choices=JOBS)
parser.add_argument(
    "source", help="folder that holds <table>.parquet for the tables that the job reads"
)
parser.add_argument(
    "--result",
    metavar="FOLDER",
    help="write the result to this new folder instead of printing it",
)
parser.add_argument(
    "--master", help="Spark master; by default the one given to spark-submit"
)
args = parser.parse_args()

result = JOBS[args.job](build_session(args.master), args.source)
if args.result:
    result.write.parquet(args.result)
else:
    result.show()
