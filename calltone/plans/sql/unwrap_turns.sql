SELECT transcript_id, container,
       len(list_filter(elements, lambda element: json_type(element) = 'OBJECT'))::INT AS objects
FROM ({{payloads}}) WHERE container IS NOT NULL
