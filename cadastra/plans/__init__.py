"""The registry's jobs declared on the operators.

``silver`` cleans raw tables, ``gold`` publishes the count marts, ``registry``
gives every job its inputs, and the other modules hold the analyses built
on the silver tables: state and activity reports, company and partner
networks, time series, data quality and version merges.
"""
