"""DataFrame operators: line parsing, graph structure, ranking and reports."""
