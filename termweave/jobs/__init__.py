"""Built-in jobs for a book catalog, a directory of race tracks and their search traffic.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Many also take
``out_dir``, the output directory, which defaults to a new subdirectory of the shared directory. If an
earlier job has already indexed the catalog there, they reuse that index to avoid analyzing it again.
"""
