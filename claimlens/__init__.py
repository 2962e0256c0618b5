"""claimlens: motor-claims reporting on Spark.

Raw, versioned operational tables go in; reporting tables for claims,
service funnels, ledgers, invoices, margins, complaints, handlers and tasks
come out.  Every report is a composition of DataFrame operators, with the
business rules (:mod:`claimlens.config`) and the reporting date passed in.
"""

__version__ = "0.1.0"
