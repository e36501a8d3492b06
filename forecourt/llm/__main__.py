"""Run the corpus operators on the tables in a data folder."""

import argparse

from forecourt import cli
from forecourt.llm import queries
from forecourt.registry import get_module_queries

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="forecourt.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    cli.add_query_commands(commands, get_module_queries(queries))
    cli.main(parser=parser)
