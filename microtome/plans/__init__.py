"""Complete jobs. Each takes a session and the folder of input tables, and returns a DataFrame.

These optional arguments mean the same wherever they occur:

``out_dir``
    Where the job keeps its tables, models and reports. Without it, every run gets a new folder
    under the session's checkpoint folder; with it, a stopped run can be started again and goes on.
``slides``
    Where patches come from. The default is ``slide_files`` with ``slide_tiles``;
    ``SlideFiles.in_folder`` reads image files directly.
``network``
    What turns a patch into features. The default is the filter bank in ``net_filters``;
    ``OnnxNetwork`` runs any exported image network.
``model_dir``
    The folder of a saved classifier. The default comes from ``stored_models``.
``pids``, ``segment``
    Only these slides, or only this one rectangle instead of the table of segments.
``patch_size``, ``zoom_level``
    How much a patch shows. A model is saved with them, and scoring takes the model's by default.
``pyramid_dir``
    A table stored by ``slide_pyramid``, which spares reducing the tiles for zoomed views.

The ``*_sql`` modules state the results of the jobs beside them in DuckDB's SQL, as a test.
"""
