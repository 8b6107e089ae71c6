"""``python -m phonelog``: the command line of the batch jobs."""

import sys

from phonelog.cli import main

main(sys.argv[1:])
