"""Spark pipelines that compute market indicators from property-sale declarations.

The packages are layered, and each depends only on those listed above it:

``functions``  column expressions
``sources``    source file readers and table storage
``operators``  domain-agnostic DataFrame operators
``plans``      DataFrame transformations for models, reports and checks
``jobs``       batch jobs that write tables
``streaming``  streaming jobs that update tables as data arrives
``queries``    predefined queries over a directory of input tables
"""

__version__ = "0.1.0"
