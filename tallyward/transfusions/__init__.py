"""Blood transfusion analytics: lab value extraction from free text, hospital audits and reports."""
