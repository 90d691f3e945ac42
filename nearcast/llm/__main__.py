"""Run a corpus query on a folder of Parquet tables and write its result."""

import argparse
from collections.abc import Sequence

from nearcast.llm import queries
from nearcast.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.personal_data,
        queries.languages,
        queries.near_duplicates,
        queries.licenses,
        queries.source_mix,
        queries.packed_pieces,
        queries.nearest_vectors,
        queries.deduplicated_lines,
        queries.exact_duplicates,
        queries.toxicity,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nearcast.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the result as Parquet")
    arguments = parser.parse_args(argv)
    QUERIES[arguments.name](
        build_session(arguments.name), arguments.data_dir
    ).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
